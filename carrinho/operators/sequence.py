"""Previous / next row within a group, without putting a whole group in one task.

A window partitioned by the group sorts each group in a single task, so a
group holding a large share of the rows (one account with most of the
orders) becomes one slow task. Here rows are range-partitioned on
(group, order keys) into slices, so a hot group spans many slices. ``lag`` or
``lead`` runs within each slice's part of a group, and the one row per slice
that touches the next slice (a table bounded by the number of slices) is
joined in where a group goes on.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrinho.session import materialize


def neighbour_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    direction: str = "previous",
    prefix: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add, per row, ``values`` of the previous (or next) row of the same group in ``order``.

    ``order`` must make rows of a group distinct (add a tie-breaking id).
    Columns are named ``prefix + value`` (prefix defaults to 'prev_' or
    'next_'); the first (last) row of a group gets NULLs. Equivalent to
    ``lag``/``lead`` over ``Window.partitionBy(group).orderBy(order)``.
    ``slices`` fixes the number of range slices; by default adaptive
    execution sizes them.
    """
    group, order, values = list(group), list(order), list(values)
    back = direction == "previous"
    prefix = prefix or ("prev_" if back else "next_")
    keys = [F.col(k).asc_nulls_first() for k in group + order]
    by_range = df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    # Written once: slices must hold the same rows each time they are read.
    ranged = materialize(by_range.withColumn("_slice", F.spark_partition_id()))

    # The row of each slice that the neighbouring slice continues from. Structs order NULL first, like the slices.
    edge = F.max_by if back else F.min_by
    edges = ranged.groupBy("_slice").agg(
        edge(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(group + values)]), F.struct(*group, *order)).alias("_e")
    )
    beside = Window.orderBy(F.col("_slice") if back else F.desc("_slice"))  # one row per slice
    edges = edges.select("_slice", F.lag("_e").over(beside).alias("_edge"))

    within = Window.partitionBy("_slice", *group).orderBy(*[k if back else F.desc_nulls_last(c) for k, c in zip(keys[len(group) :], order)])
    goes_on = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_edge._{i}")) for i, g in enumerate(group)])
    from_edge = (F.col("_row") == 1) & F.col("_edge").isNotNull() & goes_on
    numbered = ranged.select(
        "*", F.row_number().over(within).alias("_row"), *[F.lag(v).over(within).alias(f"_lag{i}") for i, v in enumerate(values)]
    ).join(edges, "_slice", "left")
    return numbered.select(
        *df.columns,
        *[
            F.when(from_edge, F.col(f"_edge._{len(group) + i}")).otherwise(F.col(f"_lag{i}")).alias(prefix + v)
            for i, v in enumerate(values)
        ],
    )
