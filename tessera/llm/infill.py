"""Fill-in-the-middle examples: texts cut in three and put together with the middle last.

A model trained on them learns to write text that fits between two given parts.
The cut falls between units, a word with the white space before it. Counting the
units gives each text a pattern of its own, in which two counted groups and the
rest capture the three parts in a single match. Every quantifier in it is
possessive: the match never goes back, so its time and stack stay bounded for
texts of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.runtime import read_table

#: A word with the white space before it, or white space at the end of a text.
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
#: What stands before the prefix, the suffix and the middle.
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
ANY_MARK = "<[PSM]>"
#: Order of the parts after the marks in both forms: prefix or suffix first.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
SEED = 42

INFILL_SQL = r"""
WITH draws AS (
  SELECT doc_id, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
         [('0x' || substr(sha256('42:' || coalesce(doc_id::VARCHAR, '')), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
  FROM documents
), cuts AS (
  SELECT *, len(units) AS n, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
         CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain' WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
  FROM draws
), parts AS (
  SELECT *, array_to_string(units[1:a], '') AS prefix, array_to_string(units[a + 1:b], '') AS middle, array_to_string(units[b + 1:], '') AS suffix
  FROM cuts
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""


def draw(doc_id: Column, group: int, seed: int = SEED) -> Column:
    """A number from 0 to 2**32 - 1 that depends on the seed, the id and ``group`` (0 to 7) only; null ids draw as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def parts_of(output: Column, form: Column) -> dict[str, Column]:
    """Prefix, suffix and middle of an example in either form; null for plain ones."""
    pieces = F.split(output, ANY_MARK, -1)
    at = lambda part: F.coalesce(*(F.when(form == name, pieces[order.index(part) + 1]) for name, order in FORMS.items()))
    return {part: at(part) for part in MARKS}


def restore(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = parts_of(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(parts["prefix"], parts["middle"], parts["suffix"]))


def fill_in_middle(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = SEED) -> DataFrame:
    """``row``, a struct of the columns of ``docs`` (doc_id, text and any others), and ``example``, a struct.

    example.output is the text as trained on. example.form tells how it was
    made: psm (prefix, suffix, middle), spm (suffix first) or plain (as it was).
    example.n is the number of units. Of all texts ``share`` percent are cut, of
    these ``suffix_first`` percent have the suffix first. Null and empty texts,
    and those that hold one of the marks, stay plain; a null text counts as
    empty. Rows equal in id and text give equal examples.
    """
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    drawn = docs.select(F.struct("*").alias("row")).select("row", text.alias("text"), *(draw(F.col("row.doc_id"), i, seed).alias(f"h{i}") for i in range(4)))
    counted = drawn.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    one, two = F.col("h0") % (F.col("n") + 1), F.col("h1") % (F.col("n") + 1)
    plain = (F.col("text") == "") | F.col("text").rlike(ANY_MARK) | (F.col("h2") % 100 >= share)
    form = F.when(plain, "plain").when(F.col("h3") % 100 < suffix_first, "spm").otherwise("psm")
    cut = counted.select("row", "text", "n", F.least(one, two).alias("a"), F.greatest(one, two).alias("b"), form.alias("form"))
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*+)\z", "a", F.col("b") - F.col("a"))
    groups = {"prefix": "$1", "middle": "$2", "suffix": "$3"}
    layout = {name: "".join(MARKS[part] + groups[part] for part in order) for name, order in FORMS.items()}
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace("text", pattern, F.when(F.col("form") == "psm", layout["psm"]).otherwise(layout["spm"]))
    )
    return cut.select("row", F.struct("n", "form", output.alias("output")).alias("example"))


def infill_digest(spark, tables_dir: str) -> DataFrame:
    """Form, part lengths and hashes of the fill-in-the-middle example of every row of ``documents``."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    output, form = F.col("example.output"), F.col("example.form")
    parts = parts_of(output, form)
    return made.select(
        "row.doc_id",
        "example.n",
        "example.form",
        *(F.char_length(parts[part]).cast("long").alias(f"{part}_chars") for part in ("prefix", "middle")),
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restore(output, form), 256).alias("restored_sha256"),
    )
