"""Backslash-escaped, comma-separated fields.

Reading left to right, a backslash escapes the next character (``\\,`` is a
comma inside a field, ``\\\\`` one backslash) and an unescaped comma ends a
field, so k unescaped commas give k + 1 fields. A field whose raw text is
exactly ``\\N`` is null (the usual null marker of such files); a final lone
backslash is kept. Double quotes are ordinary characters.

The split is one regular expression with possessive quantifiers, which runs
in linear time even on fields hundreds of kilobytes long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A final backslash that escapes nothing (the line may end in escape pairs before it).
_LONE_FINAL_BACKSLASH = r"(?s)^((?:[^\\]++|\\.)*+)\\\z"
# One field and the comma that ends it.
_FIELD = r"(?s)((?:[^,\\]++|\\.)*+),"
# An escape pair.
_ESCAPE = r"(?s)\\(.)"
NULL_MARKER = "\\N"


def split_escaped(line: Column) -> Column:
    """The list of fields of a backslash-escaped comma-separated line."""
    literal_final = F.regexp_replace(line, _LONE_FINAL_BACKSLASH, r"$1\\\\")
    raw = F.regexp_extract_all(F.concat(literal_final, F.lit(",")), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(f == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(
            F.regexp_replace(f, _ESCAPE, "$1")
        ),
    )
