"""As-of join: for each row, the latest event of its group up to the row's own time.

Rows and events are put in one order of group and time and cut into range
slices, so a group with a large share of the rows spans many tasks. Each slice
looks back within itself; what lies before it is one event per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrinho.session import materialize


def latest_event(
    rows: DataFrame, events: DataFrame, group: str, time: str, strict: bool = True, slices: int | None = None
) -> DataFrame:
    """Add ``event``, a struct of all columns of the latest of ``events`` in the row's group.

    Both tables have the columns ``group`` and ``time``. ``strict`` takes
    events before the row's time only, else those at it count too. Of several
    events at one time, the one whose columns sort last counts. Rows without
    an event, a group or a time get NULL.
    """
    known = events.where(F.col(group).isNotNull() & F.col(time).isNotNull())
    place = [F.col(group).alias("_group"), F.col(time).alias("_time")]
    # At one time, events sort after the rows that they must not reach.
    queries = rows.select(*place, F.lit(0 if strict else 1).alias("_side"), F.struct("*").alias("_row"))
    found = known.select(*place, F.lit(1 if strict else 0).alias("_side"), F.struct("*").alias("_event"))
    stacked = queries.unionByName(found, allowMissingColumns=True)
    keys = ["_group", "_time", "_side"]
    by_range = stacked.repartitionByRange(slices, *keys) if slices else stacked.repartitionByRange(*keys)
    ranged = materialize(by_range.withColumn("_slice", F.spark_partition_id()))

    last = F.max(F.when(F.col("_event").isNotNull(), F.struct("_group", "_time", "_event")))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    edges = ranged.groupBy("_slice").agg(last.alias("_last")).select("_slice", F.last("_last", ignorenulls=True).over(before).alias("_edge"))

    upto = Window.partitionBy("_slice", "_group").orderBy("_time", "_side", "_event").rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumn("_within", F.last("_event", ignorenulls=True).over(upto)).where(F.col("_row").isNotNull())
    carried = F.when(F.col("_edge._group") == F.col("_group"), F.col("_edge._event"))
    event = F.when(F.col("_time").isNotNull(), F.coalesce("_within", carried))
    return within.join(edges, "_slice", "left").select("_row.*", event.alias("event"))
