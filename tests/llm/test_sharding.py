from collections import Counter

from tessera.llm import sharding


def test_shards_fit_and_hold_every_row(spark):
    # Invented rows: one id repeated in a third of them, null ids and texts, a row over the limit, a clashing column.
    rows = [(i, "x" * (i % 50), i) for i in range(600)] + [(7, "y" * 30, i) for i in range(300)] + [(None, None, 1), (901, "z" * 5000, 2)]
    out = sharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(4), limit=1000).collect()
    assert Counter(tuple(r.row) for r in out) == Counter(rows)
    sizes, members = Counter(), Counter()
    for r in out:
        sizes[r.shard] += r.bytes
        members[r.shard] += 1
    assert all(size <= 1000 or members[shard] == 1 for shard, size in sizes.items())
    assert len(sizes) < 200
    names = sorted(sizes)
    bits = ["".join(f"{int(c, 16):04b}" for c in n[1:].split("-")[0]) + n.split("-")[1] for n in names if n.count("-") == 1]
    assert not any(i != j and b.startswith(a) for i, a in enumerate(bits) for j, b in enumerate(bits))


def test_equal_rows_fill_pages_wherever_they_lie(spark):
    rows = spark.range(64, numPartitions=64).selectExpr("7L AS doc_id", "repeat('x', 50) AS text")
    sizes = Counter()
    for r in sharding.write_shards(rows.union(rows.limit(3)), limit=800).collect():
        sizes[r.shard] += r.bytes
    assert sum(sizes.values()) == 67 * 50 and max(sizes.values()) <= 800 and len(sizes) == 5


def test_small_and_empty_tables(spark):
    one = sharding.write_shards(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"))
    assert {r.shard for r in one.collect()} == {"h-"}
    assert sharding.write_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
