"""Approximate reports, sampling, market baskets, review-linked orders and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrinho.functions.parse import month_start
from carrinho.operators.graph import connected_components
from carrinho.operators.sketches import approx_distinct, approx_quantiles, bernoulli_sample, heavy_hitters
from carrinho.plans.etl import clean_sales, clean_sales_sql
from carrinho.plans.sales import SALES_LINES_SQL, monthly_sales_totals, sales_by_category_month, sales_lines, with_month
from carrinho.session import materialize, new_work_dir
from carrinho.sources.files import read_table

SUMMARY_PRECISION = 14  # sketches of up to 2**14 cells


def approx_distinct_customers_by_month(lines: DataFrame) -> DataFrame:
    """Per purchase month: exact line count and a HyperLogLog estimate of distinct customers."""
    return (
        lines.groupBy(month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), approx_distinct("customer_unique_id").alias("approx_customers"))
    )


def store_month_summaries(lines: DataFrame, path: str) -> None:
    """Store one sketch of the customers of each month in ``lines``, replacing those months alone."""
    sketches = with_month(lines).groupBy("month").agg(F.hll_sketch_agg("customer_unique_id", F.lit(SUMMARY_PRECISION)).alias("customers"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def distinct_customers_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct customers of every range of months, from the stored summaries alone (error about 1 %).

    A summary is a few kilobytes, whatever the number of lines. For each first
    month, one pass over the later ones merges them step by step.
    """
    stored = spark.read.schema("customers binary, month date").parquet(path)
    months = F.broadcast(stored.agg(F.collect_list("month").alias("months")))  # calendar months
    starts = stored.join(months).select(
        F.explode(F.filter("months", lambda m: m <= F.col("month"))).alias("from_month"), F.col("month").alias("to_month"), "customers"
    )
    upto = Window.partitionBy("from_month").orderBy("to_month")
    merged = starts.withColumn("merged", F.hll_union_agg("customers").over(upto))
    estimate = F.coalesce(F.hll_sketch_estimate("merged").cast("double"), F.lit(0.0))
    return merged.select("from_month", "to_month", estimate.alias("approx_customers"))


def approx_price_percentiles_by_category(lines: DataFrame) -> DataFrame:
    """Per English category: lines and approximate median and 90th percentile price."""
    q = (
        lines.where(F.col("product_category_name_english").isNotNull())
        .groupBy("product_category_name_english")
        .agg(F.count(F.lit(1)).alias("lines"), approx_quantiles("sales_price", [0.5, 0.9]).alias("_q"))
    )
    return q.select(
        "product_category_name_english", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_products(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Products on at least ``min_share`` of all lines, found in one pass with a frequent-items sketch."""
    return heavy_hitters(lines.select("product_id"), "product_id", min_share).select(
        "product_id", F.col("est_count").alias("est_units")
    )


def stratified_order_sample(lines: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of orders, independent per order, so each state keeps ~fraction.

    Selection hashes (seed, order_id), so it does not depend on partitioning.
    """
    orders = (
        lines.groupBy("order_id")
        .agg(F.min("customer_state").alias("customer_state"))
        .where(F.col("customer_state").isNotNull())
    )
    return bernoulli_sample(orders, fraction, seed, "order_id").select("order_id", "customer_state")


def frequent_category_pairs(lines: DataFrame, min_support: int = 2) -> DataFrame:
    """Category pairs bought in the same order: support, confidence and lift.

    Each order's basket is its sorted set of distinct categories; pairs are
    generated inside the basket, so an order yields at most c*(c-1)/2 pairs
    for c categories (bounded by the category list, not by the data).
    """
    baskets = materialize(
        lines.where(F.col("product_category_name_english").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_category_name_english")).alias("basket"))
    )
    n_baskets = baskets.count()
    singles = baskets.select(F.explode("basket").alias("c")).groupBy("c").agg(F.count(F.lit(1)).alias("n"))
    pairs = baskets.where(F.size("basket") >= 2).select(
        F.explode(
            F.expr(
                "flatten(transform(sequence(0, size(basket) - 2), "
                "i -> transform(slice(basket, i + 2, size(basket)), b -> named_struct('a', basket[i], 'b', b))))"
            )
        ).alias("p")
    )
    support = (
        pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= min_support)
    )
    ca = singles.select(F.col("c").alias("category_a"), F.col("n").alias("_na"))
    cb = singles.select(F.col("c").alias("category_b"), F.col("n").alias("_nb"))
    out = support.join(ca, "category_a").join(cb, "category_b")
    return out.select(
        "category_a",
        "category_b",
        "support",
        (F.col("support") / F.col("_na")).alias("confidence"),
        (F.col("support") * F.lit(float(n_baskets)) / (F.col("_na") * F.col("_nb"))).alias("lift"),
    )


def review_order_components(cleaned: DataFrame) -> DataFrame:
    """Orders linked through shared reviews, grouped into connected clusters of 2+ orders.

    A review on k orders contributes k-1 edges (each order to the review's
    smallest order), never all k*(k-1)/2 pairs.
    """
    links = (
        cleaned.where(F.col("order_id").isNotNull() & F.col("review_id").isNotNull())
        .select("review_id", "order_id")
        .distinct()
    )
    roots = links.groupBy("review_id").agg(F.min("order_id").alias("root"), F.count(F.lit(1)).alias("_k")).where(
        F.col("_k") >= 2
    )
    edges = links.join(roots, "review_id").where(F.col("order_id") != F.col("root")).select(
        F.col("order_id").alias("src"), F.col("root").alias("dst")
    )
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("order_id"), F.col("component").alias("component_id"), "component_size"
    )


def _trend_fit(monthly: DataFrame, group: list[str], origin, t_next: int):
    """OLS of revenue on month index t per group (slope 0 and mean revenue for a single month)."""
    t = F.months_between("month", F.lit(origin)).cast("int")
    fit = monthly.withColumn("t", t).groupBy(*group).agg(
        F.count(F.lit(1)).alias("months_used"),
        F.regr_slope("revenue", "t").alias("_slope"),
        F.regr_intercept("revenue", "t").alias("_icpt"),
        F.avg("revenue").alias("_mean"),
    )
    slope = F.when(F.col("months_used") > 1, F.coalesce(F.col("_slope"), F.lit(0.0))).otherwise(F.lit(0.0))
    icpt = F.when(F.col("months_used") > 1, F.coalesce(F.col("_icpt"), F.col("_mean"))).otherwise(F.col("_mean"))
    return fit.select(*group, slope.alias("slope"), icpt.alias("intercept"), "months_used")


def next_month_sales_forecast(lines: DataFrame) -> DataFrame:
    """One row: next month's revenue from a straight-line trend over monthly revenue."""
    monthly = materialize(monthly_sales_totals(lines).select("month", "revenue"))  # a few rows, read several times
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    if span["lo"] is None:
        return monthly.sparkSession.createDataFrame(
            [], "forecast_month date, forecast_revenue double, slope double, intercept double, months_used bigint"
        )
    t_next = _months(span["lo"], span["hi"]) + 1
    fit = _trend_fit(monthly, [], span["lo"], t_next)
    return fit.select(
        F.add_months(F.lit(span["hi"]), 1).alias("forecast_month"),
        (F.col("intercept") + F.col("slope") * F.lit(float(t_next))).alias("forecast_revenue"),
        "slope",
        "intercept",
        "months_used",
    )


def sales_forecast_backtest(lines: DataFrame) -> DataFrame:
    """Per month with earlier months: its revenue as the trend over those months foretold it, and the error.

    The windows run over one row per calendar month, so they stay small
    whatever the number of lines.
    """
    everything = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    t = F.months_between("month", F.min("month").over(everything)).cast("double")
    monthly = monthly_sales_totals(lines).select("month", "revenue").withColumn("t", t)
    trend = F.regr_intercept("revenue", "t").over(earlier) + F.regr_slope("revenue", "t").over(earlier) * F.col("t")
    used = F.count(F.lit(1)).over(earlier)
    forecast = monthly.select(
        "month",
        F.when(used > 1, trend).otherwise(F.avg("revenue").over(earlier)).alias("forecast_revenue"),
        F.col("revenue").alias("actual_revenue"),
        used.alias("months_used"),
    ).where(F.col("months_used") > 0)
    error = F.col("forecast_revenue") - F.col("actual_revenue")
    share = F.when(F.col("actual_revenue") != 0, F.abs(error) / F.abs("actual_revenue"))
    return forecast.select(
        "month", "forecast_revenue", "actual_revenue", error.alias("error"), share.alias("error_share"), "months_used"
    )


def category_sales_forecast(lines: DataFrame) -> DataFrame:
    """Per English category: next month's revenue from a straight-line trend over its monthly revenue.

    Months are indexed from the earliest month of all lines; a category's
    months without lines are absent, not zero.
    """
    by_month = materialize(sales_by_category_month(lines))
    span = by_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    per = by_month.where(F.col("product_category_name_english").isNotNull())
    if span["lo"] is None:
        return per.select(
            "product_category_name_english",
            F.lit(None).cast("date").alias("forecast_month"),
            F.lit(None).cast("double").alias("forecast_revenue"),
            F.lit(None).cast("double").alias("slope"),
            F.lit(None).cast("double").alias("intercept"),
            F.lit(None).cast("bigint").alias("months_used"),
        ).where(F.lit(False))
    t_next = _months(span["lo"], span["hi"]) + 1
    fit = _trend_fit(per, ["product_category_name_english"], span["lo"], t_next)
    return fit.select(
        "product_category_name_english",
        F.add_months(F.lit(span["hi"]), 1).alias("forecast_month"),
        (F.col("intercept") + F.col("slope") * F.lit(float(t_next))).alias("forecast_revenue"),
        "slope",
        "intercept",
        "months_used",
    )


def seasonal_sales_forecast(lines: DataFrame) -> DataFrame:
    """Next month's revenue from a linear trend times a month-of-year seasonal index.

    Classical multiplicative decomposition over the monthly totals: fit the
    trend by least squares, average each calendar month's revenue-to-trend
    ratio into a seasonal index (normalized to mean 1 over the months seen),
    and forecast trend(next) x index(next month's calendar month). A
    calendar month never seen gets index 1.
    """
    monthly = materialize(monthly_sales_totals(lines).select("month", "revenue"))  # a few rows, read several times
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    schema = (
        "forecast_month date, forecast_revenue double, trend_revenue double, seasonal_index double, "
        "seasonal_years bigint, months_used bigint"
    )
    if span["lo"] is None:
        return monthly.sparkSession.createDataFrame([], schema)
    t_next = _months(span["lo"], span["hi"]) + 1
    fit = _trend_fit(monthly, [], span["lo"], t_next).first()
    t = F.months_between("month", F.lit(span["lo"])).cast("double")
    trend = F.lit(fit["intercept"]) + F.lit(fit["slope"]) * t
    ratios = monthly.select(
        F.month("month").alias("moy"), F.when(trend > 0, F.col("revenue") / trend).alias("ratio")
    ).where(F.col("ratio").isNotNull())
    index = ratios.groupBy("moy").agg(F.avg("ratio").alias("raw"), F.count(F.lit(1)).alias("years"))
    # Twelve rows at most: normalize the indexes to average 1.
    norm = index.agg(F.avg("raw").alias("m")).first()["m"] or 1.0
    nxt = _add_month(span["hi"])
    trend_next = fit["intercept"] + fit["slope"] * t_next
    row = index.where(F.col("moy") == nxt.month).select((F.col("raw") / F.lit(norm)).alias("si"), "years").first()
    si = row["si"] if row is not None else 1.0
    years = row["years"] if row is not None else 0
    return monthly.sparkSession.createDataFrame(
        [(nxt, float(trend_next * si), float(trend_next), float(si), int(years), int(fit["months_used"]))], schema
    )


def _months(lo, hi) -> int:
    return (hi.year - lo.year) * 12 + (hi.month - lo.month)


def _add_month(d):
    return d.replace(year=d.year + (d.month // 12), month=d.month % 12 + 1, day=1)


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables.
# ---------------------------------------------------------------------------


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(read_table(spark, data_dir, "order_feed"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_lines(_cleaned(spark, data_dir))


def approx_distinct_customers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(_lines(spark, data_dir))


def distinct_customers_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summaries of all months, then answer every range from them."""
    path = new_work_dir(spark, "month_summaries")
    store_month_summaries(_lines(spark, data_dir), path)
    return distinct_customers_by_period(spark, path)


def approx_price_percentiles_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_price_percentiles_by_category(_lines(spark, data_dir))


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_products(_lines(spark, data_dir))


def stratified_order_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_order_sample(_lines(spark, data_dir))


def frequent_category_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_category_pairs(_lines(spark, data_dir))


def review_order_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_order_components(_cleaned(spark, data_dir))


def next_month_sales_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's revenue, write it to a forecast folder and return it read back."""
    path = new_work_dir(spark, "forecast")
    next_month_sales_forecast(_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sales_forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_forecast_backtest(_lines(spark, data_dir))


def category_sales_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_sales_forecast(_lines(spark, data_dir))


def seasonal_sales_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_sales_forecast(_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

FREQUENT_CATEGORY_PAIRS_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
b AS (SELECT DISTINCT order_id, product_category_name_english AS c FROM lines
      WHERE product_category_name_english IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT c, count(*) AS k FROM b GROUP BY c),
p AS (SELECT x.c AS category_a, y.c AS category_b, count(*) AS support
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.c < y.c GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.category_a, p.category_b, p.support, p.support / sa.k AS confidence,
       p.support * n.n / (sa.k * sb.k) AS lift
FROM p JOIN s sa ON sa.c = p.category_a JOIN s sb ON sb.c = p.category_b, n
"""

_MONTHLY = """monthly AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales_price) AS revenue
                FROM lines GROUP BY 1)"""

NEXT_MONTH_SALES_FORECAST_BODY = f"""
WITH {_MONTHLY},
span AS (SELECT min(month) AS lo, max(month) AS hi FROM monthly),
pts AS (SELECT date_diff('month', span.lo, month) AS t, revenue FROM monthly, span),
fit AS (SELECT count(*) AS months_used,
               CASE WHEN count(*) > 1 THEN coalesce(regr_slope(revenue, t), 0.0) ELSE 0.0 END AS slope,
               CASE WHEN count(*) > 1 THEN coalesce(regr_intercept(revenue, t), avg(revenue)) ELSE avg(revenue) END AS intercept
        FROM pts)
SELECT CAST(span.hi + INTERVAL 1 MONTH AS DATE) AS forecast_month,
       intercept + slope * (date_diff('month', span.lo, span.hi) + 1) AS forecast_revenue,
       slope, intercept, months_used
FROM fit, span WHERE months_used > 0
"""
NEXT_MONTH_SALES_FORECAST_SQL = f"WITH lines AS ({SALES_LINES_SQL}) SELECT * FROM ({NEXT_MONTH_SALES_FORECAST_BODY})"

SALES_FORECAST_BACKTEST_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}), {_MONTHLY},
pts AS (SELECT month, revenue, date_diff('month', (SELECT min(month) FROM monthly), month) AS t FROM monthly),
f AS (SELECT a.month, a.revenue AS actual_revenue, count(*) AS months_used,
             CASE WHEN count(*) > 1 THEN regr_intercept(b.revenue, b.t) + regr_slope(b.revenue, b.t) * a.t
                  ELSE avg(b.revenue) END AS forecast_revenue
      FROM pts a JOIN pts b ON b.month < a.month GROUP BY a.month, a.revenue, a.t)
SELECT month, forecast_revenue, actual_revenue, forecast_revenue - actual_revenue AS error,
       CASE WHEN actual_revenue <> 0 THEN abs(forecast_revenue - actual_revenue) / abs(actual_revenue) END AS error_share,
       months_used
FROM f
"""

CATEGORY_SALES_FORECAST_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
span AS (SELECT CAST(date_trunc('month', min(order_date)) AS DATE) AS lo,
                CAST(date_trunc('month', max(order_date)) AS DATE) AS hi FROM lines),
per AS (SELECT product_category_name_english, CAST(date_trunc('month', order_date) AS DATE) AS month,
               sum(sales_price) AS revenue
        FROM lines WHERE product_category_name_english IS NOT NULL GROUP BY 1, 2),
pts AS (SELECT product_category_name_english, date_diff('month', span.lo, month) AS t, revenue FROM per, span),
fit AS (SELECT product_category_name_english, count(*) AS months_used,
               CASE WHEN count(*) > 1 THEN coalesce(regr_slope(revenue, t), 0.0) ELSE 0.0 END AS slope,
               CASE WHEN count(*) > 1 THEN coalesce(regr_intercept(revenue, t), avg(revenue)) ELSE avg(revenue) END AS intercept
        FROM pts GROUP BY 1)
SELECT product_category_name_english, CAST(span.hi + INTERVAL 1 MONTH AS DATE) AS forecast_month,
       intercept + slope * (date_diff('month', span.lo, span.hi) + 1) AS forecast_revenue,
       slope, intercept, months_used
FROM fit, span
"""

# Orders linked through shared reviews: every order reached from each order,
# the component id being the smallest order reached.
REVIEW_ORDER_COMPONENTS_SQL = f"""
WITH RECURSIVE clean_sales AS ({clean_sales_sql()}),
links AS (SELECT DISTINCT review_id, order_id FROM clean_sales WHERE review_id IS NOT NULL AND order_id IS NOT NULL),
roots AS (SELECT review_id, min(order_id) AS root FROM links GROUP BY review_id HAVING count(*) >= 2),
e AS (SELECT l.order_id AS a, r.root AS b FROM links l JOIN roots r USING (review_id) WHERE l.order_id <> r.root),
edges AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
nodes AS (SELECT a AS node FROM edges UNION SELECT b FROM edges),
walk(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, w.label FROM walk w JOIN edges e ON e.a = w.node
),
comp AS (SELECT node, min(label) AS component_id FROM walk GROUP BY node)
SELECT node AS order_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
