"""Text statistics over document lines.

Input is ``doc_lines(file_name, line_no, line)``: one row per line of a
document, the document being its ``file_name`` and the order its ``line_no``.

Three tokenisation rules are supported (see ``tessera.functions.text``):
``whitespace`` (maximal runs of non-white-space characters, the default),
``space`` (split at every U+0020, empty tokens kept) and ``space_trimmed``
(trailing spaces removed first). Token counts are computed with
``regexp_count`` and length arithmetic, so counting never builds arrays; only
the frequency jobs explode tokens, and those aggregate map-side before the
shuffle so that hot words such as "the" are combined per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import TOKEN_MODES, TOKEN_PATTERN, tokens
from tessera.operators.aggregates import HLL_LG_K, approx_distinct
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.runtime import job_dir, read_table, table_path

DEFAULT_NEEDLES = ("a", "b", "the", "Spark")


def _spaces(text: Column) -> Column:
    """Number of U+0020 characters in the text."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def token_count(line: Column, mode: str = "whitespace") -> Column:
    """Number of tokens on a line under ``mode``, without building the token array."""
    if mode == "whitespace":
        return F.regexp_count(line, F.lit(TOKEN_PATTERN))
    if mode == "space":
        return _spaces(line) + 1
    if mode == "space_trimmed":
        trimmed = F.regexp_replace(line, " +\\z", "")
        return F.when((trimmed == "") & (line != ""), F.lit(0)).otherwise(_spaces(trimmed) + 1)
    raise ValueError(f"unknown token mode {mode!r}; expected one of {TOKEN_MODES}")


def document_report(lines: DataFrame) -> DataFrame:
    """Per document: lines, first line, lines with 'Spark', 'a' and 'b', most tokens on a line."""
    line = F.col("line")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by("line", "line_no").alias("first_line"),
        F.count_if(line.contains("Spark")).alias("n_spark"),
        F.coalesce(F.max(token_count(line)), F.lit(0)).cast("int").alias("max_words"),
        F.count_if(line.contains("a")).alias("n_a"),
        F.count_if(line.contains("b")).alias("n_b"),
    )


def count_containing(lines: DataFrame, needles: Sequence[str] = DEFAULT_NEEDLES, col: str = "line") -> DataFrame:
    """Lines holding each literal needle (lines, not occurrences), from one scan."""
    line = F.col(col)
    counts = [
        F.struct(F.lit(n).alias("needle"), F.count_if(line.contains(n)).alias("n")) for n in needles
    ]
    return lines.agg(F.array(*counts).alias("c")).select(F.inline("c"))


def word_frequencies(lines: DataFrame, mode: str = "whitespace", col: str = "line") -> DataFrame:
    """Occurrences of every token of column ``col`` under ``mode``."""
    words = lines.select(F.explode(tokens(F.col(col), mode)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_frequencies_by_mode(
    lines: DataFrame, modes: Sequence[str] = TOKEN_MODES, col: str = "line"
) -> DataFrame:
    """Token frequencies under several rules side by side, from one scan."""
    per_mode = F.array(
        *[F.struct(F.lit(m).alias("mode"), tokens(F.col(col), m).alias("t")) for m in modes]
    )
    exploded = lines.select(F.inline(per_mode)).select("mode", F.explode("t").alias("word"))
    return exploded.groupBy("mode", "word").agg(F.count(F.lit(1)).alias("n"))


def max_tokens_by_mode(lines: DataFrame, modes: Sequence[str] = TOKEN_MODES, col: str = "line") -> DataFrame:
    """Largest token count of any line under each rule, from one scan."""
    maxima = [
        F.struct(F.lit(m).alias("mode"), F.max(token_count(F.col(col), m)).cast("int").alias("max_words"))
        for m in modes
    ]
    return lines.agg(F.array(*maxima).alias("m")).select(F.inline("m"))


def text_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which documents hold each word, how often, where first, and how telling it is there.

    weight is n * ln(documents / documents with the word). The index is written
    in order of words, so that looking one up reads only the files around it.
    """
    src = table_path(tables_dir, "doc_lines")
    out = out_dir or job_dir(spark, "text_search_index", src)
    lines = spark.read.parquet(src)
    found = lines.select("file_name", "line_no", F.explode(tokens(F.col("line"))).alias("word"))
    cells = found.groupBy("word", "file_name").agg(F.count("*").alias("n"), F.min("line_no").alias("first_line_no"))
    cells.write.mode("overwrite").parquet(f"{out}/counts")
    cells = spark.read.parquet(f"{out}/counts")
    spread = cells.groupBy(F.col("word").alias("_word")).agg(F.count("*").alias("n_documents"))
    # A null-safe comparison deals both sides anew, so that Spark can split words that every document holds.
    joined = cells.join(spread, F.col("word").eqNullSafe(F.col("_word")))
    total = lines.select(F.count_distinct("file_name")).scalar()
    weight = (F.col("n") * F.ln(total / F.col("n_documents"))).alias("weight")
    index = joined.select("word", "file_name", "n", "first_line_no", "n_documents", weight)
    index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name").write.mode("overwrite").parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")


# --------------------------------------------------------------------------
# Jobs over a tables folder holding doc_lines.parquet
# --------------------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_lines")


def text_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: line count, first line, 'Spark' lines, most words, 'a' and 'b' lines."""
    return document_report(_lines(spark, tables_dir))


def lines_containing_term(spark: SparkSession, tables_dir: str, term: str = "Spark") -> DataFrame:
    """Every line containing ``term`` (case-sensitive); the filter reaches the Parquet scan."""
    return _lines(spark, tables_dir).where(F.col("line").contains(term)).select(
        "file_name", "line_no", "line"
    )


def count_lines_containing(
    spark: SparkSession, tables_dir: str, needles: Sequence[str] = DEFAULT_NEEDLES
) -> DataFrame:
    """Lines holding each of several literal substrings."""
    return count_containing(_lines(spark, tables_dir), needles)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every whitespace token over all lines."""
    return word_frequencies(_lines(spark, tables_dir), "whitespace")


def word_count_by_tokenizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies under the three tokenisation rules."""
    return word_frequencies_by_mode(_lines(spark, tables_dir))


def max_words_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest number of tokens on one line, per tokenisation rule."""
    return max_tokens_by_mode(_lines(spark, tables_dir))


def top_words_approx(
    spark: SparkSession, tables_dir: str, k: int = 100, support: float = 0.001
) -> DataFrame:
    """Heavy hitters: up to ``k`` most frequent tokens occurring at least ``support``·T times.

    Counts come from a map-side-combined aggregation, so they are exact; a word
    above 1% of all tokens is always among the first 100 since fewer than 100
    words can exceed that share.
    """
    freq = word_frequencies(_lines(spark, tables_dir), "whitespace")
    total = freq.select(F.sum("n")).scalar()
    frequent = freq.where(F.col("n") >= F.lit(support) * total)
    return top_k(frequent, [F.desc("n"), F.asc("word")], k).select(
        "word", F.col("n").cast("bigint").alias("n_est")
    )


def distinct_words_approx(spark: SparkSession, tables_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog sketch estimate of the number of distinct whitespace tokens."""
    words = _lines(spark, tables_dir).select(F.explode(tokens(F.col("line"))).alias("word"))
    return words.agg(approx_distinct("word", lg_k).alias("n_distinct_est"))


def top_words_per_document(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of each document, ties by word."""
    words = _lines(spark, tables_dir).select("file_name", F.explode(tokens(F.col("line"))).alias("word"))
    counts = words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["file_name"], [F.desc("n"), F.asc("word")], k)
    return ranked.select("file_name", F.col("rank").cast("int"), "word", "n")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a view ``doc_lines``.
# --------------------------------------------------------------------------

TOKENIZED_DOC_LINES_SQL = r"""
WITH tokenized AS (
  SELECT file_name, line_no, line,
         regexp_extract_all(line, '[^\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+') AS ws,
         string_split(line, ' ') AS sp,
         CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS st
  FROM doc_lines
)
"""

TEXT_FILE_REPORT_SQL = TOKENIZED_DOC_LINES_SQL + """
SELECT file_name, count(*)::BIGINT AS n_lines, arg_min(line, line_no) AS first_line,
       count(*) FILTER (WHERE contains(line, 'Spark'))::BIGINT AS n_spark,
       COALESCE(max(len(ws)), 0)::INTEGER AS max_words,
       count(*) FILTER (WHERE contains(line, 'a'))::BIGINT AS n_a,
       count(*) FILTER (WHERE contains(line, 'b'))::BIGINT AS n_b
FROM tokenized GROUP BY file_name
"""

LINES_CONTAINING_TERM_SQL = """
SELECT file_name, line_no, line FROM doc_lines WHERE contains(line, 'Spark')
"""

COUNT_LINES_CONTAINING_SQL = """
SELECT needle, (SELECT count(*) FROM doc_lines WHERE contains(line, needle))::BIGINT AS n
FROM (VALUES ('a'), ('b'), ('the'), ('Spark')) AS t(needle)
"""

WORD_COUNT_SQL = TOKENIZED_DOC_LINES_SQL + """
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(ws) AS word FROM tokenized) GROUP BY word
"""

WORD_COUNT_BY_TOKENIZER_SQL = TOKENIZED_DOC_LINES_SQL + """
SELECT mode, word, count(*)::BIGINT AS n FROM (
  SELECT 'whitespace' AS mode, unnest(ws) AS word FROM tokenized
  UNION ALL SELECT 'space', unnest(sp) FROM tokenized
  UNION ALL SELECT 'space_trimmed', unnest(st) FROM tokenized
) GROUP BY mode, word
"""

MAX_WORDS_PER_LINE_SQL = TOKENIZED_DOC_LINES_SQL + """
SELECT 'whitespace' AS mode, max(len(ws))::INTEGER AS max_words FROM tokenized
UNION ALL SELECT 'space', max(len(sp))::INTEGER FROM tokenized
UNION ALL SELECT 'space_trimmed', max(len(st))::INTEGER FROM tokenized
"""

TOP_WORDS_PER_DOCUMENT_SQL = TOKENIZED_DOC_LINES_SQL + """
SELECT file_name, rank::INTEGER AS rank, word, n FROM (
  SELECT file_name, word, count(*)::BIGINT AS n,
         row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word) AS rank
  FROM (SELECT file_name, unnest(ws) AS word FROM tokenized) GROUP BY file_name, word
) WHERE rank <= 5
"""

TEXT_SEARCH_INDEX_SQL = TOKENIZED_DOC_LINES_SQL + """
, cells AS (
  SELECT word, file_name, count(*) AS n, min(line_no) AS first_line_no
  FROM (SELECT file_name, line_no, unnest(ws) AS word FROM tokenized) GROUP BY word, file_name
)
SELECT word, file_name, n, first_line_no, count(*) OVER (PARTITION BY word) AS n_documents,
       n * ln((SELECT count(DISTINCT file_name) FROM doc_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM cells
"""
