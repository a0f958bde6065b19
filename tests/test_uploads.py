import pytest
from oracle import assert_matches_sql, rows_of
from pyspark.sql import functions as F

from tessera.functions.escaped import split_escaped
from tessera.plans import uploads as U
from tessera.sources.uploads import load_uploads

UPLOAD_SCHEMA = "upload_path string, line_no bigint, line string"


@pytest.mark.parametrize(
    "job, sql",
    [
        (U.csv_header_names, U.CSV_HEADER_NAMES_SQL),
        (U.escaped_text_parse, U.ESCAPED_TEXT_PARSE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_jobs_match_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_table_load_status_matches_sql_and_tables_exist(spark, data_dir, tmp_path):
    status = U.csv_table_load(spark, data_dir, database="load_test", location=str(tmp_path / "db"))
    assert_matches_sql(status, data_dir, U.CSV_TABLE_LOAD_SQL)
    loaded = status.where(F.col("status") == "loaded").collect()
    assert loaded
    for row in loaded:
        table = spark.table(f"load_test.{row.table_name}")
        assert table.count() == row.n_rows
        assert len(table.columns) == row.n_columns


def test_escaped_split_edge_cases(spark):
    # Made-up escaped lines for the test.
    lines = [r"1,x\,y,z", "2,,", r"a\\b,\N,c\\", "end\\", r"q\N", "", 'say "hi",x']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = [r.f for r in df.orderBy("i").select(split_escaped(F.col("line")).alias("f")).collect()]
    assert got == [["1", "x,y", "z"], ["2", "", ""], ["a\\b", None, "c\\"], ["end\\"], ["qN"], [""], ['say "hi"', "x"]]


def test_load_twice_keeps_one_copy_and_rejects_collisions(spark, tmp_path):
    # Made-up uploads for the test; one header collides on purpose.
    rows = [
        ("uploads/t/orders.v2.csv", 1, 'order id,"unit price",ship to'),
        ("uploads/t/orders.v2.csv", 2, r"1,2\,5,home"),
        ("uploads/t/orders.v2.csv", 3, "2,3"),
        ("uploads/t/bad.csv", 1, "a b,ab"),
        ("uploads/t/bad.csv", 2, "1,2"),
        ("uploads/a/orders.v2.csv", 1, "x"),
        ("uploads/a/orders.v2.csv", 2, "old"),
    ]
    uploads = spark.createDataFrame(rows, UPLOAD_SCHEMA)
    where = str(tmp_path / "db")
    load_uploads(spark, uploads, database="twice", location=where)
    status = load_uploads(spark, uploads, database="twice", location=where)
    got = sorted(rows_of(status))
    assert got == [
        ("uploads/a/orders.v2.csv", "orders_v2", "replaced", 1, 1),
        ("uploads/t/bad.csv", "bad", "rejected", 2, 1),
        ("uploads/t/orders.v2.csv", "orders_v2", "loaded", 3, 2),
    ]
    table = spark.table("twice.orders_v2")
    assert table.columns == ["orderid", "unitprice", "shipto"]
    assert sorted(rows_of(table), key=str) == [("1", "2,5", "home"), ("2", "3", None)]
    comments = {c.name: c.description for c in spark.catalog.listColumns("twice.orders_v2")}
    assert comments == {"orderid": "orderid", "unitprice": "unitprice", "shipto": "shipto"}
    assert not spark.catalog.tableExists("twice.bad")


def test_no_name_stops_the_other_uploads(spark, tmp_path):
    # Made-up uploads with names that folders of tables often use for something else.
    names = ["_staging", "_load_status", "_SUCCESS", "status", "", "...", "select", "1", "Ünï cøde", "x" * 100]
    rows = [(f"uploads/{i}/{name}.csv", n, line) for i, name in enumerate(names) for n, line in [(1, "a,b"), (2, f"{i},x")]]
    uploads = spark.createDataFrame(rows, UPLOAD_SCHEMA)
    for _ in range(2):
        status = load_uploads(spark, uploads, database="odd_names", location=str(tmp_path / "db")).collect()
        assert {r.upload_path: r.status for r in status} == {f"uploads/{i}/{name}.csv": "loaded" if name else "rejected" for i, name in enumerate(names)}
    for r in status:
        if r.status == "loaded":
            assert [tuple(x) for x in spark.table(f"odd_names.`{r.table_name}`").collect()] == [(r.upload_path.split("/")[1], "x")]


def test_jobs_do_not_grow_with_the_number_of_uploads(spark, tmp_path):
    # Made-up uploads for the test: names in any order and case, one file without rows, one row too long.
    def load(n, name):
        rows = [(f"u/{name}{i}.csv", k, line) for i in range(n) for k, line in [(1, f"_col1,_col0,A{i},a{i}"), (2, rf"{i},x,\N,,5"), (3, "y")]]
        uploads = spark.createDataFrame([*rows, (f"u/{name}none.csv", 1, "p,q")], UPLOAD_SCHEMA)
        jobs = spark.sparkContext._jsc.sc().dagScheduler().nextJobId
        before = jobs()
        load_uploads(spark, uploads, database="many", location=str(tmp_path / "db"))
        return jobs() - before

    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        few, many = load(2, "a"), load(20, "b")
        for name in ("a0", "a1", "b0", "b19"):
            table = spark.table(f"many.{name}")
            assert table.columns == ["_col1", "_col0", f"A{name[1:]}", f"a{name[1:]}"]
            assert sorted(rows_of(table), key=str) == [(name[1:], "x", None, ""), ("y", None, None, None)]
            assert rows_of(table.where("_col0 = 'x'").select("_col1")) == [(name[1:],)]
        assert spark.table("many.anone").count() == 0
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    assert many <= few + 5
