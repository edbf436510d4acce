"""Joins of rows with one row per key, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1_000


def hot_keys(sizes: DataFrame, key: str, size: str) -> DataFrame | None:
    """(key, _parts) of keys with more than a thousandth of all rows: a part per thousandth. None if there are none.

    ``sizes`` has the number of rows of each key; read it from a written or
    checkpointed table. At most a thousand keys are that large, so the result
    may be broadcast however many rows there are.
    """
    total = sizes.agg(F.sum(size)).first()[0] or 0
    share = max(1, -(-total // SHARES))
    large = sizes.where(F.col(size) > share).select(key, F.ceil(F.col(size) / share).cast("int").alias("_parts"))
    rows = large.collect()
    return sizes.sparkSession.createDataFrame(rows, large.schema) if rows else None


def join_dealt(rows: DataFrame, groups: DataFrame, hot: DataFrame | None, key: str, by: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key``, in even tasks.

    The rows of a key in ``hot`` are dealt over its parts by the hash of
    ``by``, and each part gets its own copy of the group's row.
    """
    if hot is None:
        return rows.join(groups, key)
    hot, parts = F.broadcast(hot), F.coalesce("_parts", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(by), parts).cast("int"))
    copies = groups.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(copies.drop("_parts"), [key, "_part"]).drop("_part")
