"""Text normalization helpers.

Spark SQL has no Unicode normalization function, so NFC/NFD run as
Arrow-batched pandas UDFs; everything else (case, white space, mark removal,
word splitting) stays in JVM expressions. ASCII text is already in every
normal form and skips the Python call's work.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words: maximal runs of letters, combining marks and decimal digits.
WORD_REGEX = r"[\p{L}\p{M}\p{Nd}]+"


def _normalize_series(form: str, s: pd.Series) -> pd.Series:
    def one(v):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return None
        return v if v.isascii() else unicodedata.normalize(form, v)

    return s.map(one)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode composed form (NFC)."""
    return _normalize_series("NFC", s)


@F.pandas_udf(T.StringType())
def nfd(s: pd.Series) -> pd.Series:
    """Unicode decomposed form (NFD)."""
    return _normalize_series("NFD", s)


def squeeze_whitespace(c: Column) -> Column:
    """Trim and collapse inner white space runs to one space."""
    return F.regexp_replace(F.regexp_replace(c, r"\s+", " "), r"^ | $", "")


def fold_name(c: Column) -> Column:
    """Name folding for matching: decompose, drop combining marks, lower-case, squeeze spaces."""
    return squeeze_whitespace(F.lower(F.regexp_replace(nfd(c), r"\p{M}", "")))


def words(c: Column) -> Column:
    """Array of the words of already-normalized text."""
    return F.regexp_extract_all(c, F.lit(WORD_REGEX), 0)
