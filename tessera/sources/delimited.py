"""Typed records from delimited text lines, with rejected lines set aside.

A line is split at every occurrence of a literal separator (quotes are
ordinary characters, trailing empty fields are kept) and chosen fields are
typed: ``bigint`` and ``int`` must be base-10 integer literals that fit,
``double`` must be a literal decimal number, and ``string`` fields are kept
exactly (empty text stays empty). A line with too few fields, or with a field
that does not parse, is rejected with a reason instead of failing the job.

Presets cover the viewer (``|``, five fields), film (``|``, fields 1, 2, 3
and 5) and rating (tab, four fields) record layouts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import DECIMAL_PATTERN, parse_integer


@dataclass(frozen=True)
class Field:
    """A typed field: output name, 1-based position in the line, and type."""

    name: str
    position: int
    kind: str = "string"


@dataclass(frozen=True)
class Layout:
    """A record layout: separator, the fields kept, and the fewest fields a line needs."""

    separator: str
    fields: tuple[Field, ...]
    min_fields: int


MEMBER_LAYOUT = Layout(
    "|",
    (Field("user_id", 1, "bigint"), Field("age", 2, "int"), Field("gender", 3),
     Field("occupation", 4), Field("zip_code", 5)),
    5,
)
FILM_LAYOUT = Layout(
    "|",
    (Field("film_id", 1, "bigint"), Field("title", 2), Field("release_date", 3), Field("imdb_link", 5)),
    5,
)
RATING_LAYOUT = Layout(
    "\t",
    (Field("user_id", 1, "bigint"), Field("film_id", 2, "bigint"), Field("rating", 3, "double"),
     Field("ts", 4, "bigint")),
    4,
)


def _typed(raw, kind: str):
    if kind in ("bigint", "int"):
        return parse_integer(raw, kind)
    if kind == "double":
        return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
    if kind == "string":
        return raw
    raise ValueError(f"unsupported field type {kind!r}")


def parse_records(lines: DataFrame, layout: Layout, keep: Sequence[str] = ()) -> DataFrame:
    """Every line with its typed fields and a ``reason`` (null when accepted).

    ``keep`` lists input columns carried along (for example a line number).
    """
    parts = F.split(F.col("line"), re.escape(layout.separator), -1)
    typed = [_typed(F.get(parts, f.position - 1), f.kind).alias(f.name) for f in layout.fields]
    bad = [F.col(f.name).isNull() for f in layout.fields if f.kind != "string"]
    parsed = lines.select(*keep, "line", F.size(parts).alias("_n_fields"), *typed)
    reason = F.when(F.col("_n_fields") < layout.min_fields, F.lit("too_few_fields"))
    for f, is_bad in zip([f for f in layout.fields if f.kind != "string"], bad):
        reason = reason.when(is_bad, F.lit(f"bad_{f.name}"))
    return parsed.withColumn("reason", reason).drop("_n_fields")


def accepted(parsed: DataFrame, layout: Layout) -> DataFrame:
    """The accepted records, typed, in layout order."""
    return parsed.where(F.col("reason").isNull()).select(*[f.name for f in layout.fields])


def load_records(spark: SparkSession, lines: DataFrame, layout: Layout, out_dir: str) -> DataFrame:
    """Parse the lines, write accepted records and rejected lines in one pass; return the records.

    The write is partitioned by outcome: ``outcome=accepted`` holds the typed
    records, ``outcome=rejected`` each rejected line's text and reason. It
    overwrites, so a rerun replaces the previous load.
    """
    parsed = parse_records(lines, layout)
    rejected = F.col("reason").isNotNull()
    parsed.select(
        *[F.when(~rejected, F.col(f.name)).alias(f.name) for f in layout.fields],
        F.when(rejected, F.col("line")).alias("line"),
        "reason",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias("outcome"),
    ).write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return (
        spark.read.parquet(out_dir)
        .where(F.col("outcome") == "accepted")
        .select(*[F.col(f.name).cast(f.kind) for f in layout.fields])
    )


def rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines written by ``load_records``, with their reasons."""
    return spark.read.parquet(out_dir).where(F.col("outcome") == "rejected").select("line", "reason")
