from collections import Counter
from math import isclose, log

import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F

from tessera.plans import phrases, search


def test_search_matches_a_scan_of_all_documents(spark, data_dir):
    assert_matches_sql(search.text_search(spark, data_dir), data_dir, search.TEXT_SEARCH_SQL)


def test_order_and_repetition_of_words_do_not_matter(spark, small_dir):
    index = search.stored_index(spark, small_dir)
    answers = [search.search_index(index, [s]).drop("search").orderBy("rank").collect() for s in ("the data", "data\tthe  data")]
    assert answers[0] == answers[1] and answers[0]
    assert search.search_index(index, ["nosuchword anywhere", ""]).count() == 0


def test_only_the_parts_of_the_index_around_the_words_are_read(spark, small_dir, tmp_path):
    index = search.stored_index(spark, small_dir)
    plan = search.search_index(index, ["Spark query"])._jdf.queryExecution().executedPlan().toString()
    assert "In(word, [Spark,query])" in plan and "doc_lines" not in plan
    cut = [r.word for r in index.select("word").distinct().orderBy("word").collect()]
    groups = index.groupBy(F.input_file_name()).agg(F.min("word").alias("low"), F.max("word").alias("high")).orderBy("low").collect()
    assert len(cut) > 1 and all(a.high <= b.low for a, b in zip(groups, groups[1:]))


def test_phrases_match_sql(spark, data_dir):
    assert_matches_sql(phrases.frequent_phrases(spark, data_dir), data_dir, phrases.FREQUENT_PHRASES_SQL)


@pytest.mark.parametrize("least", [1, 2])
def test_phrases_of_small_texts(spark, least):
    # Invented lines: "new york" belongs together, "the" stands before anything.
    lines = ["new york", "in new  york\tthe city", "the the", "the cat", "", " ", "one", "the city the cat", "york new"]
    pairs = Counter(p for line in lines for p in zip(line.split(), line.split()[1:]))
    total, first, second = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    want = {(a, b): n * log(n * total / (first[a] * second[b])) for (a, b), n in pairs.items() if n >= least and n * total > first[a] * second[b]}
    counts = phrases.pair_counts(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = {(r.first_word, r.second_word): r.score for r in phrases.associated_pairs(counts, least).collect()}
    assert got.keys() == want.keys() and all(isclose(got[p], want[p]) for p in want)
