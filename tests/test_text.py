import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from oracle import assert_matches_sql, rows_of
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.plans import text as X

EDGE_LINES = ["", "  ", " a  b ", "a\tb", "x　y z", "a\x1cb", "Spark spark"]


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("whitespace", [[], [], ["a", "b"], ["a", "b"], ["x", "y", "z"], ["a", "b"], ["Spark", "spark"]]),
        ("space", [[""], ["", "", ""], ["", "a", "", "b", ""], ["a\tb"], ["x　y z"], ["a\x1cb"], ["Spark", "spark"]]),
        ("space_trimmed", [[""], [], ["", "a", "", "b"], ["a\tb"], ["x　y z"], ["a\x1cb"], ["Spark", "spark"]]),
    ],
)
def test_tokenizer_rules(spark, mode, expected):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(EDGE_LINES)], "i int, line string")
    got = [r.t for r in df.orderBy("i").select(tokens(F.col("line"), mode).alias("t")).collect()]
    assert got == expected
    counts = [r.c for r in df.orderBy("i").select(X.token_count(F.col("line"), mode).alias("c")).collect()]
    assert counts == [len(e) for e in expected]


ALPHABET = "ab Z\t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85         　​᠎.é"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=20))
def test_whitespace_tokens_agree_with_python_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = [r.t for r in df.orderBy("i").select(tokens(F.col("line")).alias("t")).collect()]
    assert got == [s.split() for s in lines]
    got_space = [r.t for r in df.orderBy("i").select(tokens(F.col("line"), "space").alias("t")).collect()]
    assert got_space == [s.split(" ") for s in lines]


@pytest.mark.parametrize(
    "job, sql",
    [
        (X.text_file_report, X.TEXT_FILE_REPORT_SQL),
        (X.text_search_index, X.TEXT_SEARCH_INDEX_SQL),
        (X.lines_containing_term, X.LINES_CONTAINING_TERM_SQL),
        (X.count_lines_containing, X.COUNT_LINES_CONTAINING_SQL),
        (X.word_count, X.WORD_COUNT_SQL),
        (X.word_count_by_tokenizer, X.WORD_COUNT_BY_TOKENIZER_SQL),
        (X.max_words_per_line, X.MAX_WORDS_PER_LINE_SQL),
        (X.top_words_per_document, X.TOP_WORDS_PER_DOCUMENT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_jobs_match_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_empty_term_matches_every_line(spark, data_dir):
    n = spark.read.parquet(f"{data_dir}/doc_lines.parquet").count()
    assert X.lines_containing_term(spark, data_dir, term="").count() == n


def test_top_words_within_error_bounds(spark, data_dir):
    exact = {r.word: r.n for r in rows_of_df(X.word_count(spark, data_dir))}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in X.top_words_approx(spark, data_dir).collect()}
    assert len(got) <= 100
    for word, n in exact.items():
        if n > 0.01 * total:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= 0.001 * total
        assert abs(est - exact[word]) <= 0.001 * total


def test_distinct_words_within_three_percent(spark, data_dir):
    exact = X.word_count(spark, data_dir).count()
    est = X.distinct_words_approx(spark, data_dir).collect()[0].n_distinct_est
    assert abs(est - exact) <= 0.03 * exact


def rows_of_df(df):
    return df.collect()


def test_first_line_follows_line_numbers(spark):
    rows = [("d", 3, "third"), ("d", 1, "first"), ("d", 2, ""), ("e", 5, "only")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r[0]: r[1:] for r in rows_of(X.document_report(df).select("file_name", "first_line", "n_lines", "max_words"))}
    assert got == {"d": ("first", 3, 1), "e": ("only", 1, 1)}


def test_first_in_order_and_custom_text_column(spark):
    from tessera.operators.aggregates import first_in_order

    df = spark.createDataFrame([("d", 3, "c"), ("d", 1, "a b"), ("e", 2, "z")], "doc string, pos int, body string")
    assert sorted(rows_of(first_in_order(df, "body", "pos", ["doc"]))) == [("d", "a b"), ("e", "z")]
    assert rows_of(first_in_order(df, "body", "pos")) == [("a b",)]
    counts = sorted(rows_of(X.word_frequencies(df, col="body")))
    assert counts == [("a", 1), ("b", 1), ("c", 1), ("z", 1)]
