"""A training corpus from raw documents, in five stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import find_leaks
from tessera.llm.packing import pack_documents
from tessera.llm.quality import with_quality
from tessera.llm.repeats import remove_repeats
from tessera.llm.simhash import near_duplicates
from tessera.llm.workspace import Workspace
from tessera.runtime import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return with_quality(docs).where("quality.kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, null ids last.

    Ids may be null or repeated, so rows are told apart by id and text; rows
    equal in both are one document, of which any stays.
    """
    key = [F.isnull("doc_id").alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash")]
    found = near_duplicates(docs.select(F.struct(*key).alias("doc_id"), "text"))
    groups = Workspace(spark, "groups").save(found.where("doc_id = component_id").select("doc_id.*"), "kept")
    # The same columns serve the join and the removal of repeats, so texts move once.
    kept = docs.select(*key, F.struct("*").alias("row")).join(groups, groups.columns, "left_semi")
    return kept.dropDuplicates(groups.columns).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that occur more than once; those with no words left go."""
    cut = remove_repeats(docs).where("words.n_words > words.n_removed").select("row.*")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return find_leaks(docs, read_table(spark, tables_dir, "benchmark")).where(F.size("items") == 0).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of at most 2048 token ids, as pieces with their ids."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read again."""
    space, docs = Workspace(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = space.save(stage(spark, docs, tables_dir), f"stage-{i}")
    return docs
