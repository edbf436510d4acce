"""Gapless numbers within groups, however large one group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def number_within(df: DataFrame, group: str, order: list[str], into: str, rows: int) -> DataFrame:
    """Add ``into``: 0, 1, 2, ... within each value of ``group``, one of ``rows`` rows in all.

    A group is dealt over hash buckets of the ``order`` columns. Rows are
    numbered within their bucket, and each bucket starts where the one before
    it ends, so no task sorts a whole group. ``group`` must not be null. Read
    from a written or checkpointed table, since the rows are read twice.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        dealt.groupBy(group, "_bucket")
        .agg(F.count("*").alias("_n"))
        .select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    numbered = dealt.withColumn("_place", place).join(firsts, [group, "_bucket"])
    return numbered.withColumn(into, F.col("_first") + F.col("_place")).drop("_bucket", "_place", "_first")
