"""Physical-plan checks: the jobs stay on the JVM and use the plans they are meant to."""

import re

import pytest

from tessera.plans import  ratings, text


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_lookups_push_filters_to_the_scan(spark, small_dir, capsys):
    plan = plan_of(ratings.lookup_member_ratings(spark, small_dir), capsys)
    assert "EqualTo(user_id,789)" in plan
    plan = plan_of(text.lines_containing_term(spark, small_dir), capsys)
    assert "StringContains(line,Spark)" in plan


def test_word_count_reads_only_the_text_column(spark, small_dir, capsys):
    plan = plan_of(text.word_count(spark, small_dir), capsys)
    assert "ReadSchema: struct<line:string>" in plan


def test_per_viewer_top_k_is_cut_before_the_shuffle(spark, small_dir, capsys):
    plan = plan_of(ratings.top_rated_by_member(spark, small_dir), capsys)
    assert "WindowGroupLimit" in plan
