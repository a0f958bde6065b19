"""Word counts over a stream of text lines ``(seq, sent_at, arrived_at, line)``.

Tokens are the ``space`` rule: split at every U+0020, empty tokens kept, tabs
not splitting, case kept.

* ``word_count_stream`` counts words per second of arrival, keeping no state
  between batches: every micro-batch writes its own partial counts per
  (second, word) under its batch id, so a replayed batch rewrites its own
  rows. A second that straddles two micro-batches is the sum of its partials.
  The same job emits, after each batch, the top ten words of every second the
  batch touched.
* ``word_totals_stream`` keeps running totals in Spark's state store (a
  streaming aggregation in update mode) and publishes the changed totals of
  each batch as a changelog.
* ``event_time_stream`` counts words per one-minute window of send time, and
  ``trending_stream`` finds the words that rise from one five-minute window to the
  next. A line counts only if it arrives at most ten minutes after its window
  closes; see ``tessera.streaming.windows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import space_tokens
from tessera.operators.ranking import top_k_per_group
from tessera.runtime import job_dir, table_path
from tessera.streaming.common import (
    batch_writer,
    latest_per_key,
    read_batches,
    run,
    table_stream,
    with_trigger,
    write_batch,
)
from tessera.streaming.windows import WindowJob, published_windows, unfinished_windows, window_stream

PREVIEW_SIZE = 10
ALLOWED_LATENESS_MINUTES = 10
TRENDING_SIZE = 10
TRENDING_SECONDS = 300


def _words(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(*keep, F.explode(space_tokens(F.col("line"))).alias("word"))


def _second_counts(df: DataFrame) -> DataFrame:
    with_second = df.select(F.date_trunc("second", "arrived_at").alias("batch_start"), "line")
    return _words(with_second, "batch_start").groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_stream(lines: DataFrame, out_dir: str, live: bool = False, k: int = PREVIEW_SIZE) -> StreamingQuery:
    """Per-second word counts and per-second top-``k`` previews, batch by batch."""
    counts_path = f"{out_dir}/counts"
    preview_path = f"{out_dir}/preview"

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        write_batch(_second_counts(df), batch_id, counts_path)
        partials = spark.read.parquet(counts_path)
        mine = partials.where(F.col("batch_id") == batch_id)
        first, last = mine.agg(F.min("batch_start"), F.max("batch_start")).first()
        if first is None:
            return
        # Only this batch's seconds can change; the range filter lets Parquet
        # statistics skip the files of older batches.
        recent = partials.where(F.col("batch_start").between(first, last))
        totals = (
            recent.join(mine.select("batch_start").distinct(), "batch_start", "left_semi")
            .groupBy("batch_start", "word")
            .agg(F.sum("n").alias("n"))
        )
        preview = top_k_per_group(totals, ["batch_start"], [F.desc("n"), F.asc("word")], k)
        write_batch(preview.select("batch_start", F.col("rank").cast("int"), "word", "n"), batch_id, preview_path)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/checkpoint")
    return with_trigger(writer, live).start()


def second_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Published per-second counts: the sum of every batch's partial counts."""
    partials = read_batches(spark, f"{out_dir}/counts", "batch_start timestamp, word string, n bigint")
    return partials.groupBy("batch_start", "word").agg(F.sum("n").cast("bigint").alias("n"))


def second_previews(spark: SparkSession, out_dir: str) -> DataFrame:
    """Published previews: for each second, the preview emitted by the last batch touching it."""
    previews = read_batches(spark, f"{out_dir}/preview", "batch_start timestamp, rank int, word string, n bigint")
    last = previews.groupBy("batch_start").agg(F.max("batch_id").alias("batch_id"))
    return previews.join(last, ["batch_start", "batch_id"], "left_semi").select("batch_start", "rank", "word", "n")


def word_totals_stream(lines: DataFrame, out_dir: str, live: bool = False) -> StreamingQuery:
    """Running word totals in the state store; each batch's changed totals go to a changelog."""
    totals = _words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{out_dir}/changelog"))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    return with_trigger(writer, live).start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Published running totals: every word's latest total."""
    changelog = read_batches(spark, f"{out_dir}/changelog", "word string, n bigint")
    return latest_per_key(changelog, ["word"], ["n"])


def _counts(counts: DataFrame) -> DataFrame:
    return counts.select("window_start", "word", "n")


def rising_words(counts: DataFrame, k: int = TRENDING_SIZE) -> DataFrame:
    """Per window the ``k`` words that rose most over the window before: rank, word, n and n_before."""
    later = F.timestamp_seconds(F.unix_seconds("window_start") + TRENDING_SECONDS).alias("window_start")
    before = counts.select(later, "word", F.col("n").alias("n_before"))
    rose = counts.join(before, ["window_start", "word"], "left").select("window_start", "word", "n", F.coalesce("n_before", F.lit(0)).alias("n_before"))
    ranked = top_k_per_group(rose.where("n > n_before"), ["window_start"], [F.desc(F.col("n") - F.col("n_before")), F.asc("word")], k)
    return ranked.select("window_start", F.col("rank").cast("int"), "word", "n", "n_before")


MINUTE_COUNTS = WindowJob(60, 60 * (1 + ALLOWED_LATENESS_MINUTES), space_tokens, _counts, "window_start timestamp, word string, n bigint")
TRENDING = WindowJob(
    TRENDING_SECONDS,
    TRENDING_SECONDS + 60 * ALLOWED_LATENESS_MINUTES,
    lambda line: F.filter(space_tokens(line), lambda word: word != ""),
    rising_words,
    "window_start timestamp, rank int, word string, n bigint, n_before bigint",
    back=TRENDING_SECONDS,
)


def event_time_stream(lines: DataFrame, out_dir: str, live: bool = False) -> StreamingQuery:
    """Counts per one-minute send-time window; lines arriving too late are dropped."""
    return window_stream(lines, out_dir, MINUTE_COUNTS, live)


def trending_stream(lines: DataFrame, out_dir: str, live: bool = False) -> StreamingQuery:
    """The words of each five-minute send-time window that rose most over the window before."""
    return window_stream(lines, out_dir, TRENDING, live)


def closed_windows(spark: SparkSession, out_dir: str, job: WindowJob = MINUTE_COUNTS) -> DataFrame:
    """Windows published so far: those whose deadline has passed."""
    return published_windows(spark, out_dir, job)


def open_windows(spark: SparkSession, out_dir: str, job: WindowJob = MINUTE_COUNTS) -> DataFrame:
    """Windows that may still change."""
    return unfinished_windows(spark, out_dir, job)


# --------------------------------------------------------------------------
# Jobs over a tables folder holding line_stream.parquet
# --------------------------------------------------------------------------


def _drained(spark: SparkSession, tables_dir: str, job: str, start) -> str:
    src = table_path(tables_dir, "line_stream")
    out = job_dir(spark, job, src)
    run(start(table_stream(spark, tables_dir, "line_stream"), out, False), False)
    return out


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per one-second arrival batch of the text stream."""
    out = _drained(spark, tables_dir, "stream_word_count", word_count_stream)
    return second_counts(spark, out)


def stream_word_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words of every one-second batch of the text stream."""
    out = _drained(spark, tables_dir, "stream_word_count", word_count_stream)
    return second_previews(spark, out)


def stream_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals over the whole text stream."""
    out = _drained(spark, tables_dir, "stream_word_totals", word_totals_stream)
    return current_totals(spark, out)


def stream_event_time_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per minute of send time, late lines dropped: closed plus still-open windows."""
    out = _drained(spark, tables_dir, "stream_event_time_word_count", event_time_stream)
    return closed_windows(spark, out).unionByName(open_windows(spark, out))


def stream_trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the stream suddenly talks about: the words that rose most per five minutes of send time."""
    out = _drained(spark, tables_dir, "stream_trending_words", trending_stream)
    return closed_windows(spark, out, TRENDING).unionByName(open_windows(spark, out, TRENDING))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a view ``line_stream``.
# --------------------------------------------------------------------------

STREAM_WORD_COUNT_SQL = """
SELECT date_trunc('second', arrived_at) AS batch_start, word, count(*)::BIGINT AS n
FROM (SELECT arrived_at, unnest(string_split(line, ' ')) AS word FROM line_stream)
GROUP BY ALL
"""

STREAM_WORD_PREVIEW_SQL = """
SELECT batch_start, rank::INTEGER AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word) AS rank FROM (
    SELECT date_trunc('second', arrived_at) AS batch_start, word, count(*)::BIGINT AS n
    FROM (SELECT arrived_at, unnest(string_split(line, ' ')) AS word FROM line_stream)
    GROUP BY ALL))
WHERE rank <= 10
"""

STREAM_WORD_TOTALS_SQL = """
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM line_stream) GROUP BY word
"""

STREAM_EVENT_TIME_WORD_COUNT_SQL = """
SELECT window_start, word, count(*)::BIGINT AS n FROM (
  SELECT date_trunc('minute', sent_at) AS window_start, unnest(string_split(line, ' ')) AS word
  FROM line_stream
  WHERE arrived_at <= date_trunc('minute', sent_at) + INTERVAL 11 MINUTE)
GROUP BY ALL
"""

STREAM_TRENDING_WORDS_SQL = """
WITH words AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) AS window_start, unnest(string_split(line, ' ')) AS word
  FROM line_stream WHERE arrived_at <= time_bucket(INTERVAL 5 MINUTE, sent_at) + INTERVAL 15 MINUTE
), counts AS (SELECT window_start, word, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL
), changes AS (
  SELECT c.*, coalesce(b.n, 0) AS n_before
  FROM counts c LEFT JOIN counts b ON b.word = c.word AND b.window_start = c.window_start - INTERVAL 5 MINUTE
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n - n_before DESC, word) AS rank FROM changes WHERE n > n_before
)
SELECT window_start, rank::INTEGER AS rank, word, n, n_before FROM ranked WHERE rank <= 10
"""
