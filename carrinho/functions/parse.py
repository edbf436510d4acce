"""Strict, ANSI-safe parsers for the feed's text columns.

Spark's own casts are lenient in places (``'1.5d'`` casts to a double) and
raise under ANSI mode on bad input; these expressions accept exactly the
documented text forms and give NULL for everything else, whatever the
session's ANSI and time-zone settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with two-digit fields and seconds below 60; no
# surrounding white space, no 'T' and no fraction. '$' would also match before a
# final line break.
STRICT_TIMESTAMP_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

# A decimal number with optional sign, fraction and exponent.
DECIMAL_NUMBER_REGEX = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strict_timestamp(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text into a wall-clock ``timestamp_ntz``.

    Text that does not match the pattern exactly, or names no valid calendar
    time (Feb 30, hour 24), gives NULL. Built from the text's fields, so the
    session time zone and DST gaps never shift the value.
    """
    s = _col(c).cast("string")
    parsed = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).try_cast("int"),
        F.substring(s, 6, 2).try_cast("int"),
        F.substring(s, 9, 2).try_cast("int"),
        F.substring(s, 12, 2).try_cast("int"),
        F.substring(s, 15, 2).try_cast("int"),
        F.substring(s, 18, 2).try_cast("decimal(8,6)"),
    )
    return F.when(s.rlike(STRICT_TIMESTAMP_REGEX), parsed)


def strict_double(c: Column | str) -> Column:
    """Parse decimal text (white space trimmed) into a double.

    Accepts an optional sign, digits with an optional fraction and an
    optional exponent. 'NaN', 'Infinity', decimal commas, '1.5d' and empty
    text all give NULL.
    """
    s = strip_whitespace(_col(c).cast("string"))
    return F.when(s.rlike(DECIMAL_NUMBER_REGEX), s.try_cast("double"))


def zip_key(c: Column | str) -> Column:
    """Standard zip-prefix key: trimmed; all-digit text shorter than 5 is left-padded with zeros."""
    s = F.trim(_col(c))
    return F.when(s.rlike(r"^[0-9]{1,4}\z"), F.lpad(s, 5, "0")).otherwise(s)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def is_missing(c: Column | str) -> Column:
    """NULL, or NaN for floating-point columns (empty text is not missing)."""
    col = _col(c)
    return col.isNull() | F.isnan(col)
