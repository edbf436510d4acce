"""Removal of single rows from a table whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT = "_row"


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a hash of all columns: rows that share it and their id are repeats of one another."""
    present = [F.col(c).isNotNull() for c in docs.columns]  # the hash skips nulls
    return docs.withColumn(FINGERPRINT, F.xxhash64(*docs.columns, *present))


def without_rows(docs: DataFrame, removed: DataFrame, id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``removed``, which has their ids and fingerprints, does not name."""
    removed = removed.select(F.col(id).alias("_id"), F.col(FINGERPRINT).alias("_removed"))
    named = (F.col(FINGERPRINT) == F.col("_removed")) & F.col(id).eqNullSafe(F.col("_id"))
    return with_fingerprint(docs).join(removed, named, "left_anti").drop(FINGERPRINT)
