"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the cab records use for a missing value, quotes included.
NULL_MARKER = "'null'"

# Default layout of text timestamps in the feeds.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def utc_time(text: Column | str, fmt: str = TIME_FORMAT) -> Column:
    """Parse ``text`` as a UTC time in layout ``fmt``; null when it does not parse.

    The UTC offset is appended before parsing, so the result is the same instant
    whatever ``spark.sql.session.timeZone`` the session runs with.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(col, F.lit(" +0000")), F.lit(f"{fmt} Z"))


def marker_to_null(text: Column | str, marker: str = NULL_MARKER) -> Column:
    """``text`` with the missing-value marker replaced by a real null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col == F.lit(marker), F.lit(None).cast("string")).otherwise(col)


def is_decimal_int(text: Column | str) -> Column:
    """True when ``text`` is an optional sign followed by decimal digits."""
    col = F.col(text) if isinstance(text, str) else text
    return col.rlike(r"^[+-]?[0-9]+$")


def ascii_words(text: Column | str) -> Column:
    """Array of the maximal runs of ASCII letters, digits and underscore, lower-cased.

    This is what splitting at every run of Java ``\\W`` characters yields, minus the
    empty tokens; accented letters separate words (``café`` gives ``caf``). Tokens are
    extracted before lower-casing so that no non-ASCII letter can turn into an ASCII
    one.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(col, F.lit(r"[A-Za-z0-9_]+"), 0), F.lower)


def space_tokens(text: Column | str) -> Column:
    """Array of the tokens between single spaces (U+0020), empty tokens removed.

    Tabs, punctuation and case are kept exactly.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(col, " "), lambda t: t != F.lit(""))
