"""Near-duplicate documents by the share of word shingles that they have in common.

The join is exact. It rests on relations between sets, which spare most comparisons:

* Documents with equal sets are compared as one.
* A shingle that no other set holds cannot be shared. Counting all shingles
  first leaves only the sets that have enough repeated ones.
* Two similar sets share one of their rarest shingles. Every such shingle lists its
  sets with their place in it and what is left behind that place. A block of a list
  is skipped where its best place cannot lead to the similarity asked for.
* Sets close to a leader are in one group at once. Only sets of different groups are
  compared further, and a large group at a time: what a set shares with the group's
  first member is computed once, what it shares with the others follows from
  the few shingles in which they differ from the first.

Shingles and sets are known by 64-bit hashes; among n sets about n*n / 2**65 pairs
match by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.components import components
from tessera.llm.wordscan import mix, scan, spans_hash, text_slices
from tessera.llm.workspace import Workspace
from tessera.runtime import read_table

SHINGLE = 5
PERCENT = 80
#: Bytes of text whose shingles are counted together.
BUCKET_BYTES = 64 << 20
#: Groups of more sets are compared as a whole, in parts of about so many shingles.
SMALL_GROUP = 32
PART_SHINGLES = 400_000
_SHINGLE_BASE = 0xA0761D6478BD642F
_MANY = np.uint32(0xFFFFFFFF)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each text's distinct shingles, in order of hash, then text.

    Shingles are runs of ``size`` lower-cased words; a shorter text is one shingle.
    """
    words = scan(texts, lower=True)
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), shingles)
    starts = np.repeat(words.first[:-1] - (np.cumsum(shingles) - shingles), shingles) + np.arange(len(text))
    hashes = spans_hash(words.hashes(), starts, np.minimum(starts + size, words.first[1:][text]), _SHINGLE_BASE)
    order = np.argsort(hashes, kind="stable")
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return text[new], hashes[new]


def set_ids(text: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and id of the sets of ``n`` texts; equal sets have equal ids."""
    sizes, mixed = np.bincount(text, minlength=n), mix(hashes)
    halves = [np.bincount(text, weights=half, minlength=n).astype(np.uint64) for half in (mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32))]
    return sizes, mix(halves[0] + (halves[1] << np.uint64(32)) + sizes.astype(np.uint64)).view(np.int64)


def add_set_ids(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id, of any type, n_shingles and set_id of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            sizes, ids = set_ids(*shingle_sets(part.column(1), size), len(part))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), pa.array(ids)], ["doc_id", "n_shingles", "set_id"])

    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, StructType([chosen.schema["doc_id"], StructField("n_shingles", LongType()), StructField("set_id", LongType())]))


def _by_byte(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of integers, byte column by byte column, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1)[:, :width].T.tobytes()


def _from_bytes(data: list[bytes], width: int, kind: str) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint8).reshape(width, -1).T for x in data]
    out = np.zeros((sum(map(len, parts)), np.dtype(kind).itemsize), np.uint8)
    if parts:
        np.concatenate(parts, out=out[:, :width])
    return out.view(kind).ravel()


def least_common(n, percent: int = PERCENT):
    """Fewest shingles that a set of ``n`` shares with any set similar to it."""
    return (percent * n + 99) // 100


def needless_copies(rows: DataFrame) -> DataFrame:
    """Every doc_id of ``rows`` (doc_id, set_id) whose sets all belong to a smaller doc_id too."""
    first = rows.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    return rows.select("doc_id").distinct().join(first, "doc_id", "left_anti").where("doc_id is not null")


def repeated_sets(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, copies: DataFrame | None = None) -> DataFrame:
    """The sets that may be similar to others, by the number of shingles that occur in two texts or more.

    Returns set_id, n (shingles), tokens (the repeated ones, rare ones first) and
    rare, how many of these must be looked up to meet every similar set. The texts
    of ``copies`` (doc_id) are not counted: all their shingles would be repeated ones.
    """
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    counted = docs if copies is None else docs.join(copies, "doc_id", "left_anti")
    texts = counted.select(F.col("text").cast("string").alias("text"))
    bits = max(8, (total // BUCKET_BYTES).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per bucket of hashes and block of texts; a hash goes once a block, with its text or their number."""
        block = TaskContext.get().partitionId() << 32
        for part in text_slices(batches, 0):
            text, hashes = shingle_sets(part.column(0), size)
            sizes, ids = set_ids(text, hashes, len(part))
            new = np.ones(len(hashes) + 1, dtype=bool)
            new[1:-1] = hashes[1:] != hashes[:-1]
            heads = np.flatnonzero(new)
            counts, heads = np.diff(heads).astype("<u4"), heads[:-1]
            sent, holder = hashes[heads].astype("<u8"), np.where(counts == 1, text[heads], 0).astype("<u4")
            borders = np.searchsorted(sent >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
            rows = []
            for b in np.flatnonzero(np.diff(borders)):
                here = slice(borders[b], borders[b + 1])
                rows.append((int(b), block, _by_byte(sent[here], 7), _by_byte(counts[here], 4), _by_byte(holder[here], 4), None))
            shared = ~(new[:-1] & new[1:])
            head = np.concatenate(([len(part)], sizes, ids, text[shared], hashes[shared].view(np.int64))).astype("<i8").tobytes()
            rows.append((((block >> 32) * 7919 + block) % (1 << bits), block, None, None, None, head))
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["bucket", "block", "hashes", "counts", "holders", "head"])
            block += 1

    def count(table: pa.Table) -> pa.Table:
        """For every block its hashes that occur in two texts or more, how common they are, and who holds them."""
        heads, rows = table.filter(pc.is_valid(table["head"])), table.filter(pc.is_null(table["head"]))
        sent = rows["hashes"].to_pylist()
        hashes = _from_bytes(sent, 7, "<u8")
        counts = _from_bytes(rows["counts"].to_pylist(), 4, "<u4")
        holders = np.where(counts == 1, _from_bytes(rows["holders"].to_pylist(), 4, "<u4"), _MANY)
        order = np.argsort(hashes, kind="stable")
        new = np.ones(len(order), dtype=bool)
        new[1:] = hashes[order[1:]] != hashes[order[:-1]]
        starts = np.flatnonzero(new)
        totals = np.zeros(len(order), dtype=np.int64)
        if len(order):
            totals[order] = np.repeat(np.add.reduceat(counts[order].astype(np.int64), starts), np.diff(np.append(starts, len(order))))
            hashes |= np.uint64(table["bucket"][0].as_py() >> (bits - 8)) << np.uint64(56)
        level, found = np.frexp(totals)[1].astype(np.uint8), totals > 1
        out, at = {"block": [], "hashes": [], "levels": [], "holders": [], "head": []}, 0
        for block, data in zip(rows["block"].to_pylist(), sent):
            here = slice(at, at + len(data) // 7)
            at = here.stop
            if found[here].any():
                values = (block, *(x[here][found[here]].tobytes() for x in (hashes, level, holders)), None)
                for column, value in zip(out.values(), values):
                    column.append(value)
        for block, head in zip(heads["block"].to_pylist(), heads["head"].to_pylist()):
            for column, value in zip(out.values(), (block, None, None, None, head)):
                column.append(value)
        return pa.table({c: pa.array(v, pa.int64() if c == "block" else pa.binary()) for c, v in out.items()})

    def gather(table: pa.Table) -> pa.Table:
        """The sets of one block that have enough repeated shingles."""
        head = np.frombuffer(next(x for x in table["head"].to_pylist() if x is not None), "<i8")
        n, rest = int(head[0]), head[1:]
        sizes, ids, (text, hashes) = rest[:n], rest[n : 2 * n], rest[2 * n :].reshape(2, -1)
        joined = lambda c, kind: np.frombuffer(b"".join(x for x in table[c].to_pylist() if x is not None), kind)
        found, level, holder = joined("hashes", "<i8"), joined("levels", np.uint8), joined("holders", "<u4")
        several = np.flatnonzero(holder == _MANY)
        several = several[np.argsort(found[several])]
        one = holder != _MANY
        text = np.concatenate((text, holder[one]))
        level = np.concatenate((level[several[np.searchsorted(found[several], hashes)]] if len(several) else level[:0], level[one]))
        hashes = np.concatenate((hashes, found[one]))
        order = np.lexsort((hashes, level, text))
        repeated = np.bincount(text, minlength=n)
        rare = repeated - least_common(sizes, percent) + 1
        kept = (rare > 0) & (sizes > 0)
        offsets = np.concatenate(([0], np.cumsum(repeated[kept]))).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[order][kept[text[order]]]))
        return pa.table({"set_id": ids[kept], "n": sizes[kept], "rare": rare[kept], "tokens": tokens})

    sent = texts.mapInArrow(send, "bucket int, block long, hashes binary, counts binary, holders binary, head binary")
    counted = sent.groupBy("bucket").applyInArrow(count, "block long, hashes binary, levels binary, holders binary, head binary")
    return counted.groupBy("block").applyInArrow(gather, "set_id long, n long, rare long, tokens array<long>").dropDuplicates(["set_id"])


def similar(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of n and m shingles with ``common`` shared ones are similar enough."""
    return 100 * common >= percent * (n + m - common)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose sets are similar."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("tokens").alias(f"tokens_{side}")), side)
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.where(similar(common, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def common_counts(members: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Number of common tokens of each of ``others`` (rows) with each of ``members`` (columns).

    Counted in full for the first member only; the rest differ from it by the
    tokens that they have in addition or lack.
    """
    first = np.sort(members[0])
    tokens, signs, member = [], [], []
    for i, own in enumerate(members[1:], 1):
        more, less = np.setdiff1d(own, first, assume_unique=True), np.setdiff1d(first, own, assume_unique=True)
        tokens += [more, less]
        signs += [np.ones(len(more), np.int64), np.full(len(less), -1)]
        member.append(np.full(len(more) + len(less), i))
    none = [np.zeros(0, np.int64)]
    tokens, signs, member = (np.concatenate(none + x) for x in (tokens, signs, member))
    order = np.argsort(tokens)
    tokens, signs, member = tokens[order], signs[order], member[order]
    out = np.empty((len(others), len(members)), dtype=np.int64)
    for i, own in enumerate(others):
        low, high = np.searchsorted(tokens, own), np.searchsorted(tokens, own, side="right")
        counts = high - low
        at = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        out[i] = len(np.intersect1d(first, own, assume_unique=True)) + np.bincount(member[at], weights=signs[at], minlength=len(members)).astype(np.int64)
    return out


def group_links(met: DataFrame, groups: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) from sets to similar members of large groups, at most one per set and part of a group.

    ``met`` (set_id, other) says which set to compare with which group;
    ``groups`` (set_id, root) lists the members. Both are dealt into parts of bounded size.
    """
    parts = lambda rows, key, name: rows.groupBy(key).agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias(name))
    whole = sets.select("set_id", "n", "tokens")
    probes = met.join(whole, "set_id").withColumnRenamed("other", "root")
    members = groups.join(met.select(F.col("other").alias("root")).distinct(), "root", "left_semi").join(whole, "set_id")
    grid = parts(probes, "root", "across").join(parts(members, "root", "down"), "root")
    number = lambda count: F.pmod(F.xxhash64("set_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["root", "set_id", "n", "tokens"]
    cells = probes.join(grid, "root").select(*columns, F.lit(False).alias("member"), number("across").alias("x"), every("down").alias("y")).unionByName(
        members.join(grid, "root").select(*columns, F.lit(True).alias("member"), number("down").alias("y"), every("across").alias("x"))
    )

    def compare(table: pa.Table) -> pa.Table:
        is_member = table["member"].to_numpy()
        n, ids = table["n"].to_numpy(), table["set_id"].to_numpy()
        sides = [np.flatnonzero(is_member), np.flatnonzero(~is_member)]
        links = []
        if len(sides[0]) and len(sides[1]):
            members, others = ([table["tokens"][int(i)].values.to_numpy() for i in side] for side in sides)
            common = common_counts(members, others)
            near = similar(common, n[sides[1]][:, None], n[sides[0]][None, :], percent)
            links = [(ids[sides[1][i]], ids[sides[0][near[i].argmax()]]) for i in np.flatnonzero(near.any(axis=1))]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return cells.groupBy("root", "x", "y").applyInArrow(compare, "a long, b long")


def similar_groups(sets: DataFrame, space: Workspace, percent: int = PERCENT) -> DataFrame:
    """set_id and root of every set that similar sets link to others; root is the same all over a group."""
    places = sets.select("set_id", "n", F.size("tokens").alias("repeated"), (F.col("n") - F.size("tokens")).alias("own"), F.posexplode(F.slice("tokens", 1, F.col("rare").cast("int"))).alias("place", "token"))
    places = space.save(places.select("set_id", "n", "own", "token", (F.col("repeated") - F.col("place")).alias("left")), "places")
    # Sets of about equal size that share a rare shingle are compared with one of them, their leader:
    # the one with the fewest shingles of its own, as the original of many changed copies would be.
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent))).alias("band")
    leaders = places.groupBy("token", band).agg(F.min(F.struct("own", "set_id"))["set_id"].alias("a"), F.count("*").alias("sets")).where("sets > 1")
    led = places.select("token", band, F.col("set_id").alias("b")).join(leaders.select("token", "band", "a"), ["token", "band"]).where("a <> b")
    links = space.save(similar_pairs(led.select("a", "b").distinct(), sets, percent), "led")
    found = components(links, Workspace(space.spark, "leaders"))
    groups = sets.select("set_id").join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", F.coalesce("root", "set_id").alias("root"))
    groups = space.save(groups, "groups")

    # Each set meets the larger groups in its lists, unless the whole block of a list can be skipped.
    sizes = groups.groupBy("root").agg(F.count("*").alias("members"))
    known = space.save(places.join(groups.join(sizes, "root"), "set_id"), "known")
    blocks = known.groupBy("token", F.col("root").alias("other")).agg(
        F.first("members").alias("other_members"), F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max("left").alias("most_left")
    )
    smaller = F.struct("members", "root") < F.struct(F.col("other_members").alias("members"), F.col("other").alias("root"))
    fits = (100 * F.col("most_n") >= percent * F.col("n")) & (100 * F.col("n") >= percent * F.col("least_n"))
    reach = similar(F.least("left", "most_left"), F.col("n"), F.greatest("least_n", F.col("n") * percent / 100), percent)
    met = known.join(blocks, "token").where(smaller & fits & reach).select("set_id", "root", "other", "other_members").distinct()
    met = space.save(met, "met")
    few = met.where(F.col("other_members") <= SMALL_GROUP).join(groups.select(F.col("root").alias("other"), F.col("set_id").alias("b")), "other")
    more = similar_pairs(few.select(F.col("set_id").alias("a"), "b"), sets, percent).unionByName(
        group_links(met.where(F.col("other_members") > SMALL_GROUP).select("set_id", "other"), groups, sets, percent)
    )
    for side in ("a", "b"):
        more = more.join(groups.select(F.col("set_id").alias(side), F.col("root").alias(f"root_{side}")), side)
    joined = components(space.save(more.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")), "more"), Workspace(space.spark, "joined"))
    return groups.join(joined.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left").select("set_id", F.coalesce("top", "root").alias("root"))


def similar_documents(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Two documents are linked if at least ``percent`` percent of the distinct
    shingles of both together are in both. component_id is the smallest doc_id
    that links lead to. Null texts and texts without words have no shingles and
    are linked with nothing: their component_id is their own id. Null ids never
    name a component unless it has no other; repeated rows are copies.
    """
    space = Workspace(docs.sparkSession, "jaccard")
    rows = space.save(add_set_ids(docs, size), "rows")
    copies = space.save(needless_copies(rows), "copies")
    sets = space.save(repeated_sets(docs, size, percent, copies), "sets")
    groups = space.save(similar_groups(sets, space, percent).where("set_id <> root"), "roots")
    filled = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    roots = filled.join(groups, "set_id", "left").select("set_id", "least", F.coalesce("root", "set_id").alias("root"))
    names = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    # A written table lets Spark split the rows of a set that very many documents share.
    labels = space.save(roots.join(names, "root").select("set_id", "component_id"), "labels")
    named = rows.where("n_shingles > 0").join(labels, "set_id").select("doc_id", "n_shingles", "component_id")
    return named.unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def similar_document_digest(spark, tables_dir: str) -> DataFrame:
    """Number of shingles and group of similar documents of every row of ``documents``."""
    return similar_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
