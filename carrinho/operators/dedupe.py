"""Key-wise reductions: one surviving row per key, or the smallest value per column.

Both are plain grouped aggregates, so Spark combines rows map-side before the
shuffle: a key holding a third of the input leaves each task as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _not_null(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """A struct whose ordering is the columns in order, each ascending with NULLs last."""
    fields = []
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def pick_row_per_key(df: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per non-null key: the input row whose ``values`` sort first.

    The survivor is a real input row (columns are never mixed across rows)
    and the choice is repeatable: values compare in order, each ascending
    with NULLs last. Rows with any NULL key part are dropped. A table with
    only key columns reduces to its distinct keys.
    """
    key = list(key)
    values = [v for v in values if v not in key]
    kept = df.where(_not_null(key))
    if not values:
        return kept.select(*key).distinct()
    best = F.min(nulls_last_struct(values)).alias("_best")
    out = kept.groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_best.v{i}").alias(c) for i, c in enumerate(values)])


def smallest_per_key(df: DataFrame, key: Sequence[str], values: Sequence[str], drop_null_keys: bool = True) -> DataFrame:
    """One row per key holding, per column, the smallest non-null value among the key's rows."""
    key = list(key)
    src = df.where(_not_null(key)) if drop_null_keys else df
    return src.groupBy(*key).agg(*[F.min(c).alias(c) for c in values if c not in key])


def conflicting_key_counts(df: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row: distinct non-null keys, and keys whose rows disagree on ``values``.

    NULL equals NULL here; two rows disagree when any value differs. A key's
    rows all agree exactly when the smallest and largest projected row are
    equal, so this is one partially-aggregated pass, not a distinct.
    """
    key = list(key)
    values = [v for v in values if v not in key]
    kept = df.where(_not_null(key))
    if not values:
        return kept.select(*key).distinct().agg(
            F.count(F.lit(1)).alias("keys"), F.lit(0).cast("bigint").alias("conflicting_keys")
        )
    proj = F.struct(*[F.col(v).alias(v) for v in values])
    per_key = kept.groupBy(*key).agg(F.min(proj).alias("_lo"), F.max(proj).alias("_hi"))
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting_keys"),
    )
