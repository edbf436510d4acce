"""Ranking without single-partition windows.

A global ``rank()`` window moves every row into one task. These operators
rank with bounded driver traffic instead: a top-k threshold is one value, and
global "how many values are below mine" counts are prefix sums over value
ranges whose split points (one per range) come from an approximate quantile
pass. Only hot *values* meet in one task, and they arrive pre-counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrinho.session import materialize


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank", stable: bool = False) -> DataFrame:
    """Rows whose rank (1 + rows with a strictly greater ``value``) is at most ``k``.

    Ties at the boundary are all kept. The k-th largest value is found with a
    distributed take-ordered (each task keeps its own top k); the kept rows
    hold at most k distinct values, so ranking them needs a k-row table only.
    ``df`` is read more than once and joined on the value, so unless it is
    ``stable`` it is first checkpointed (floating-point sums can differ
    between evaluations).
    """
    if not stable:
        df = materialize(df)
    top = df.where(F.col(value).isNotNull()).orderBy(F.desc(value)).limit(k).agg(F.min(value).alias("t")).first()
    threshold = top["t"] if top is not None else None
    if threshold is None:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(1))
    kept = df.where(F.col(value) >= F.lit(threshold))
    levels = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    # At most k distinct values survive the threshold, so this window is k rows.
    ahead = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(value, (F.lit(1) + F.coalesce(F.sum("_n").over(ahead), F.lit(0))).cast("int").alias(rank_col))
    return kept.join(F.broadcast(ranks), on=value, how="inner")


def top_k_per_group_with_ties(df: DataFrame, group: Sequence[str], value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Per group, rows whose rank (1 + rows of the group with a strictly greater value) is at most k."""
    w = Window.partitionBy(*group).orderBy(F.desc(value))
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).where(F.col(rank_col) <= k)


def _values_below(df: DataFrame, value: str, out: str, ranges: int | None) -> DataFrame:
    """(value, ``out``) per distinct non-null value: how many rows have a strictly smaller one.

    Distinct values are counted first (hot values collapse map-side), cut
    into value ranges at approximate quantiles, prefix-summed inside each
    range, and offset by the totals of the ranges before it.
    """
    if ranges is None:
        ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    cuts = levels.select(F.col(value).cast("double").alias("_v")).approxQuantile(
        "_v", [i / ranges for i in range(1, ranges)] or [0.5], 0.001
    )
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_range").transform(
        levels.withColumn("_v", F.col(value).cast("double"))
    )
    within = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    # One row per value range: the offsets table is bounded by ``ranges``.
    totals = bucketed.groupBy("_range").agg(F.sum("_n").alias("_t"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_range").select(value, (F.col("_off") + F.col("_local")).alias(out))


def share_levels(df: DataFrame, value: str, levels: int, ranges: int | None = None) -> Column:
    """1 + floor(``levels`` * rows of ``df`` with a strictly smaller ``value`` / rows of ``df``), as an int column.

    Only the lowest value of each level is looked up, so rows are labelled
    with comparisons instead of a join. ``df`` is read more than once: pass a
    checkpointed table if its values may differ between reads. NULL values get
    NULL.
    """
    rows = df.count()
    below = _values_below(df, value, "_below", ranges)
    firsts = below.agg(
        *[F.min(F.when(F.col("_below") * levels >= F.lit(k * rows), F.col(value))) for k in range(1, levels)]
    ).first()
    level = F.lit(1)
    for k, first in enumerate(firsts, 2):
        if first is not None:
            level = F.when(F.col(value) >= F.lit(first), k).otherwise(level)
    return F.when(F.col(value).isNotNull(), level).cast("int")


def grouped_median(df: DataFrame, group: Sequence[str], value: str, out: str = "median", accuracy: int = 10000) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    Holding a whole group in one task does not scale when one group holds
    much of the data, so the median is bracketed first: a mergeable
    quantile sketch per group (rank error at most n / ``accuracy``) gives
    values just below and above the middle; rows under the bracket are only
    counted, and only the distinct values inside it (about 0.1% of the
    group) are sorted together. A group whose bracket misses the middle falls
    back to the exact percentile over its (value, count) histogram. Returns the
    group columns and ``out``; NULL values are ignored.
    """
    group = list(group)
    vals = df.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("_v"))
    hist = materialize(vals.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c")))
    margin = 3.0 / accuracy
    sketch = vals.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
    )
    tagged = _join_null_safe(hist, sketch, group, "inner")
    below = F.sum(F.when(F.col("_v") < F.col("_b")[0], F.col("_c")).otherwise(F.lit(0)))
    per = tagged.groupBy(*group).agg(below.alias("_below"))
    inside = tagged.where((F.col("_v") >= F.col("_b")[0]) & (F.col("_v") <= F.col("_b")[1]))
    running = F.sum("_c").over(Window.partitionBy(*group).orderBy("_v"))
    # Rows up to each bracketed value; the value holding 0-based rank k is the first that reaches beyond k.
    reached = _join_null_safe(inside.withColumn("_run", running), per, group, "inner").withColumn("_reach", F.col("_below") + F.col("_run"))
    low, high = F.floor((F.col("_n") - 1) / 2), F.ceil((F.col("_n") - 1) / 2)
    resolved = reached.groupBy(*group).agg(
        F.first(F.col("_below") <= low).alias("_covers"),
        F.min(F.when(F.col("_reach") > low, F.col("_v"))).alias("_m1"),
        F.min(F.when(F.col("_reach") > high, F.col("_v"))).alias("_m2"),
    )
    hit = F.col("_covers") & F.col("_m1").isNotNull() & F.col("_m2").isNotNull()
    good = resolved.where(hit).select(*group, ((F.col("_m1") + F.col("_m2")) / 2).alias(out))
    missed = resolved.where(~hit).select(*group)
    fallback = (
        _join_null_safe(hist, missed, group, "left_semi")
        .groupBy(*group)
        .agg(F.percentile("_v", 0.5, F.col("_c")).alias(out))
    )
    return good.unionByName(fallback)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a NULL group is a group); keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_r_{k}" for k in keys])
