"""Combined seller statements and repeat-purchase timing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrinho.functions.parse import month_start, strip_whitespace
from carrinho.layout import REQUIRED_COLUMNS
from carrinho.operators.cleaning import drop_missing
from carrinho.operators.ranking import grouped_median
from carrinho.operators.sequence import neighbour_in_group
from carrinho.plans.etl import CLEAN_SALES_SQL, PARSED_FEED_SQL, clean_sales, parse_feed
from carrinho.plans.reviews import resolved_reviews
from carrinho.plans.sales import SALES_LINES_SQL, sales_lines
from carrinho.sources.files import read_table


def seller_reviews(lines: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per (seller, month) of ``lines``: reviews of the orders sold, each once, and their average score."""
    scores = resolved_reviews(cleaned).where(F.col("review_score").isNotNull()).select("review_id", "review_score")
    review_orders = (
        cleaned.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
        .select("review_id", "order_id")
        .distinct()
    )
    seller_orders = lines.select("seller_id", "month", "order_id").distinct()
    return (
        seller_orders.join(review_orders, "order_id")
        .select("seller_id", "month", "review_id")
        .distinct()
        .join(scores, "review_id")
        .groupBy("seller_id", "month")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score"))
    )


def seller_scorecard(cleaned: DataFrame) -> DataFrame:
    """Per (seller, purchase month): sales, shipping-deadline compliance and review score.

    lines, orders, revenue and freight come from the resolved sales lines;
    a line is checked when its shipping limit and its order's carrier
    hand-over are known and late when hand-over came after the limit; the
    review score averages the distinct reviews (with a score) on the orders
    the seller sold in that month.
    """
    lines = sales_lines(cleaned, extra_order=["order_delivered_carrier_date"], extra_line=["shipping_limit_date"])
    lines = lines.where(F.col("seller_id").isNotNull()).withColumn("month", month_start("order_date"))
    checked = F.col("shipping_limit_date").isNotNull() & F.col("order_delivered_carrier_date").isNotNull()
    late = checked & (F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"))
    sales = lines.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("sales_price").alias("revenue"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"),
        F.count_if(checked).alias("checked_lines"),
        F.count_if(late).alias("late_lines"),
    )
    reviewed = seller_reviews(lines, cleaned)
    out = sales.join(reviewed, ["seller_id", "month"], "left")
    return out.select(
        "seller_id",
        "month",
        "lines",
        "orders",
        "revenue",
        "freight",
        "checked_lines",
        "late_lines",
        F.when(F.col("checked_lines") > 0, F.col("late_lines") / F.col("checked_lines")).alias("late_share"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        "avg_review_score",
    )


def canceled_lines(feed: DataFrame, fulfilled: DataFrame, **columns: list[str]) -> DataFrame:
    """Cancelled order lines, resolved like fulfilled ones; a line that is also ``fulfilled`` is left out."""
    complete = drop_missing(parse_feed(feed), REQUIRED_COLUMNS)
    canceled = sales_lines(complete.where(F.lower(strip_whitespace("status")) == "canceled"), **columns)
    return canceled.join(fulfilled.select("order_id", "order_item_id"), ["order_id", "order_item_id"], "left_anti")


def seller_scorecard_cancellations(feed: DataFrame) -> DataFrame:
    """Per (seller, purchase month): fulfilled sales beside cancelled lines, punctuality and review score.

    Cancelled lines are resolved like fulfilled ones, over complete feed rows
    whose status is 'canceled' in any case and spacing. A line that is also
    fulfilled counts as fulfilled only.
    """
    cleaned = clean_sales(feed)
    columns = {"extra_order": ["order_delivered_carrier_date"], "extra_line": ["shipping_limit_date"]}
    fulfilled = sales_lines(cleaned, **columns)
    canceled = canceled_lines(feed, fulfilled, **columns)
    lines = (
        fulfilled.withColumn("canceled", F.lit(False))
        .unionByName(canceled.withColumn("canceled", F.lit(True)))
        .where(F.col("seller_id").isNotNull())
        .withColumn("month", month_start("order_date"))
    )
    gone = F.col("canceled")
    checked = ~gone & F.col("shipping_limit_date").isNotNull() & F.col("order_delivered_carrier_date").isNotNull()
    late = checked & (F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"))

    def total(condition: Column, value: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0.0))

    sales = lines.groupBy("seller_id", "month").agg(
        F.count_distinct(F.when(~gone, F.col("order_id"))).alias("orders"),
        F.count_if(~gone).alias("lines"),
        total(~gone, "sales_price").alias("revenue"),
        total(~gone, "freight_value").alias("freight"),
        F.count_distinct(F.when(gone, F.col("order_id"))).alias("canceled_orders"),
        F.count_if(gone).alias("canceled_lines"),
        total(gone, "sales_price").alias("canceled_value"),
        (F.count_if(gone) / F.count(F.lit(1))).alias("canceled_share"),
        F.try_divide(F.count_if(late), F.count_if(checked)).alias("late_share"),
    )
    reviewed = seller_reviews(lines.where(~gone), cleaned).drop("reviews")
    return sales.join(reviewed, ["seller_id", "month"], "left")


def repeat_purchase_interval(lines: DataFrame) -> DataFrame:
    """Days between a customer's consecutive orders, per customer state of the later order.

    Each customer's orders run in (purchase time, order_id) order; every
    order after the first contributes its gap in days (with fraction). One
    row per state (NULL is a group): repeat_orders, customers, average and
    exact median gap. Previous orders are found with range-partitioned
    slices, so one customer with a huge share of orders spans many tasks.
    """
    orders = (
        lines.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id", "order_id")
        .agg(F.min("order_date").alias("t"), F.min("customer_state").alias("customer_state"))
    )
    with_prev = neighbour_in_group(orders, ["customer_unique_id"], ["t", "order_id"], ["t", "order_id"], "previous")
    gaps = with_prev.where(F.col("prev_order_id").isNotNull()).select(
        "customer_unique_id",
        "customer_state",
        (F.timestamp_diff("MICROSECOND", F.col("prev_t"), F.col("t")) / F.lit(86_400_000_000.0)).alias("days"),
    )
    stats = gaps.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("repeat_orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        F.avg("days").alias("avg_days"),
    )
    medians = grouped_median(gaps, ["customer_state"], "days", "median_days")
    joined = stats.join(medians, stats["customer_state"].eqNullSafe(medians["customer_state"]))
    return joined.select(stats["customer_state"], "repeat_orders", "customers", "avg_days", "median_days")


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables.
# ---------------------------------------------------------------------------


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(read_table(spark, data_dir, "order_feed"))


def seller_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_scorecard(_cleaned(spark, data_dir))


def seller_scorecard_cancellations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_scorecard_cancellations(read_table(spark, data_dir, "order_feed"))


def repeat_purchase_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_purchase_interval(sales_lines(_cleaned(spark, data_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

SELLER_SCORECARD_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
clean_sales AS ({CLEAN_SALES_SQL}),
lim AS (SELECT order_id, order_item_id, min(shipping_limit_date) AS lim FROM clean_sales
        WHERE order_item_id IS NOT NULL GROUP BY 1, 2),
car AS (SELECT order_id, min(order_delivered_carrier_date) AS car FROM clean_sales GROUP BY 1),
l AS (SELECT l.*, CAST(date_trunc('month', l.order_date) AS DATE) AS month, lim.lim, car.car
      FROM lines l JOIN lim USING (order_id, order_item_id) JOIN car USING (order_id)
      WHERE l.seller_id IS NOT NULL),
s AS (SELECT seller_id, month, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(sales_price) AS revenue,
             coalesce(sum(freight_value), 0.0) AS freight,
             count(*) FILTER (WHERE lim IS NOT NULL AND car IS NOT NULL) AS checked_lines,
             count(*) FILTER (WHERE lim IS NOT NULL AND car IS NOT NULL AND car > lim) AS late_lines
      FROM l GROUP BY 1, 2),
rv AS (SELECT review_id, min(review_score) AS score FROM clean_sales WHERE review_id IS NOT NULL GROUP BY 1),
r AS (SELECT seller_id, month, count(*) AS reviews, avg(score) AS avg_review_score FROM (
        SELECT DISTINCT so.seller_id, so.month, ro.review_id, rv.score
        FROM (SELECT DISTINCT seller_id, month, order_id FROM l) so
        JOIN (SELECT DISTINCT review_id, order_id FROM clean_sales
              WHERE review_id IS NOT NULL AND order_id IS NOT NULL) ro ON ro.order_id = so.order_id
        JOIN rv ON rv.review_id = ro.review_id
        WHERE rv.score IS NOT NULL) x
      GROUP BY 1, 2)
SELECT s.seller_id, s.month, s.lines, s.orders, s.revenue, s.freight, s.checked_lines, s.late_lines,
       CASE WHEN s.checked_lines > 0 THEN s.late_lines / s.checked_lines END AS late_share,
       coalesce(r.reviews, 0) AS reviews, r.avg_review_score
FROM s LEFT JOIN r USING (seller_id, month)
"""

SELLER_SCORECARD_CANCELLATIONS_SQL = f"""
WITH card AS ({SELLER_SCORECARD_SQL}),
lines AS ({SALES_LINES_SQL}),
raw AS (SELECT * FROM ({PARSED_FEED_SQL}) p
        WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
          AND sales_price IS NOT NULL AND NOT isnan(sales_price) AND lower(trim(status)) = 'canceled'),
o AS (SELECT order_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS month FROM raw GROUP BY 1),
c AS (SELECT order_id, order_item_id, min(seller_id) AS seller_id, min(sales_price) AS price FROM raw
      WHERE order_item_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT seller_id, month, count(DISTINCT order_id) AS canceled_orders, count(*) AS canceled_lines,
             sum(price) AS canceled_value
      FROM c JOIN o USING (order_id) ANTI JOIN lines USING (order_id, order_item_id)
      WHERE seller_id IS NOT NULL GROUP BY 1, 2)
SELECT seller_id, month, coalesce(orders, 0) AS orders, coalesce(lines, 0) AS lines, coalesce(revenue, 0.0) AS revenue,
       coalesce(freight, 0.0) AS freight, coalesce(canceled_orders, 0) AS canceled_orders,
       coalesce(canceled_lines, 0) AS canceled_lines, coalesce(canceled_value, 0.0) AS canceled_value,
       coalesce(canceled_lines, 0) / (coalesce(lines, 0) + coalesce(canceled_lines, 0)) AS canceled_share,
       late_share, avg_review_score
FROM card FULL JOIN k USING (seller_id, month)
"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
o AS (SELECT customer_unique_id, order_id, min(order_date) AS t, min(customer_state) AS customer_state
      FROM lines WHERE customer_unique_id IS NOT NULL GROUP BY 1, 2),
g AS (SELECT customer_unique_id, customer_state,
             (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY customer_unique_id ORDER BY t, order_id)))
               / 86400000000.0 AS days
      FROM o)
SELECT customer_state, count(*) AS repeat_orders, count(DISTINCT customer_unique_id) AS customers,
       avg(days) AS avg_days, median(days) AS median_days
FROM g WHERE days IS NOT NULL GROUP BY customer_state
"""
