"""Release years parsed from free-text release dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import parse_integer, strip_whitespace

# Year used when a release date holds no readable year.
UNKNOWN_YEAR = 1900
# Reference year for film ages.
AGE_AS_OF = 1998


def release_year(release_date: Column, default: int | None = UNKNOWN_YEAR) -> Column:
    """The last four characters (all, if shorter), trimmed, as a base-10 integer.

    ``07-Mar-1994`` gives 1994 and ``1994`` gives 1994; null, empty text and
    anything that is not an integer there (``unknown``, ``5-Jan-95``) give
    ``default``.
    """
    tail = strip_whitespace(F.right(release_date, F.lit(4)))
    year = parse_integer(tail, "int")
    return year if default is None else F.coalesce(year, F.lit(default))


def item_age(year: Column, as_of: int = AGE_AS_OF) -> Column:
    """Years between the release year and ``as_of``; negative for later releases."""
    return (F.lit(as_of) - year).cast("int")
