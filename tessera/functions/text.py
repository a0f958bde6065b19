"""Column expressions for white space, tokens and literal numbers.

All of them compile to JVM expressions (regular expressions, ``split``,
``try_cast``), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: every character with the Unicode White_Space property plus the
# four information separators U+001C to U+001F (the set Python's str.split uses).
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"
TOKEN_PATTERN = r"[^\p{IsWhite_Space}\x{1c}-\x{1f}]+"

# A literal decimal number: optional sign, digits with an optional point (or a
# point and digits), optional exponent. ASCII digits only.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# A decimal literal equal to zero; its exponent may exceed what a cast accepts.
ZERO_PATTERN = r"^[+-]?[0.]+([eE]|\z)"
# A base-10 integer literal with an optional sign. ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

TOKEN_MODES = ("whitespace", "space", "space_trimmed")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")


def is_blank(col: Column) -> Column:
    """True when the text is empty or only white space."""
    return col.rlike(f"^{WHITESPACE_CLASS}*\\z")


def whitespace_tokens(col: Column) -> Column:
    """Maximal runs of non-white-space characters; never an empty token."""
    return F.regexp_extract_all(col, F.lit(f"({TOKEN_PATTERN})"), 1)


def space_tokens(col: Column) -> Column:
    """Split at every U+0020 space, keeping every empty token."""
    return F.split(col, " ", -1)


def space_trimmed_tokens(col: Column) -> Column:
    """Drop trailing spaces, then split at every space keeping empty tokens.

    An empty line gives one empty token, a line of only spaces gives none.
    """
    trimmed = F.regexp_replace(col, " +\\z", "")
    return F.when((trimmed == "") & (col != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def tokens(col: Column, mode: str = "whitespace") -> Column:
    """Tokens of a line under one of the three tokenisation rules."""
    if mode == "whitespace":
        return whitespace_tokens(col)
    if mode == "space":
        return space_tokens(col)
    if mode == "space_trimmed":
        return space_trimmed_tokens(col)
    raise ValueError(f"unknown token mode {mode!r}; expected one of {TOKEN_MODES}")


def decimal_value(text: Column, sql_type: str) -> Column:
    """``text`` as a decimal of ``sql_type`` if it is a literal number that fits, else null."""
    value = F.coalesce(text.try_cast(sql_type), F.when(text.rlike(ZERO_PATTERN), F.lit(0).cast(sql_type)))
    return F.when(text.rlike(DECIMAL_PATTERN), value)


def parse_decimal(col: Column, precision: int = 18, scale: int = 2) -> Column:
    """Trimmed literal decimal rounded half-up to ``scale`` places, else null.

    Null when the text is not a literal number or the rounded value does not
    fit DECIMAL(precision, scale).
    """
    return decimal_value(strip_whitespace(col), f"decimal({precision},{scale})")


def parse_integer(col: Column, sql_type: str = "bigint") -> Column:
    """Base-10 integer literal as ``sql_type``, else null (also on overflow)."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(sql_type))
