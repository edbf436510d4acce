"""Bounded-memory aggregates: distinct counts, quantiles, heavy hitters, seeded sampling.

Each is one partially aggregated pass: tasks build small sketches of their
rows and only the sketches are shuffled and merged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Items that Spark's frequent-items sketch can track, as a power of two.
LARGEST_SKETCH = 1 << 19


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count (relative standard deviation ``rsd``) as a double."""
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_quantiles(col: str, probs: Sequence[float], accuracy: int = 10000) -> Column:
    """Array of approximate quantiles; rank error at most rows / ``accuracy``."""
    return F.percentile_approx(col, list(probs), accuracy)


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values of ``col`` on roughly ``min_share`` of all rows or more, with estimated counts.

    One pass: a frequent-items sketch per task, merged. Values whose true
    share is at least ``min_share`` are always returned; values below half
    of it never are. The sketch is sized so that its error, at most
    3.5 / size of all rows, stays below an eighth of ``min_share``; a share
    too small for the largest sketch is refused. Returns (value, est_count).
    """
    size = 1 << math.ceil(math.log2(28 / min_share))
    if size > LARGEST_SKETCH:
        raise ValueError(f"min_share must be at least {28 / LARGEST_SKETCH:.2g}")
    cut = 0.75 * min_share
    most = math.ceil(1.25 / cut)  # values that can reach the cut, estimates included
    agg = df.agg(F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k({col}, {most}, {size})").alias("_top"))
    return (
        agg.select("_n", F.explode("_top").alias("_t"))
        .where(F.col("_t.item").isNotNull() & (F.col("_t.count") >= F.lit(cut) * F.col("_n")))
        .select(F.col("_t.item").alias(col), F.col("_t.count").cast("bigint").alias("est_count"))
    )


def seeded_uniform(seed: int, *cols: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) per row, from a hash of ``seed`` and ``cols``.

    Unlike ``rand(seed)`` it does not depend on partitioning or row order,
    so the same seed selects the same rows on any cluster.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).cast("double")
    return h / F.lit(2.0**64) + F.lit(0.5)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, *key: str) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by ``seed`` and its key."""
    return df.where(seeded_uniform(seed, *key) < F.lit(fraction))
