"""Order-level logistics and payment reports.

"Orders" and "payments" resolve the cleaned feed per key to each column's
smallest non-null value, one partially aggregated shuffle each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrinho.functions.parse import month_start, strict_timestamp, strip_whitespace
from carrinho.operators.dedupe import smallest_per_key
from carrinho.operators.ranking import grouped_median
from carrinho.plans.etl import CLEAN_SALES_SQL, clean_sales, timestamp_sql
from carrinho.plans.sales import SALES_LINES_SQL, sales_lines
from carrinho.sources.files import read_table

ORDER_COLUMNS = [
    "status",
    "customer_id",
    "customer_state",
    "order_date",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
PAYMENT_COLUMNS = ["payment_type", "payment_installments", "payment_value"]


def resolved_orders(cleaned: DataFrame) -> DataFrame:
    """One row per non-null order_id; each column its smallest non-null value."""
    return smallest_per_key(cleaned, ["order_id"], ORDER_COLUMNS)


def resolved_payments(cleaned: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential), both non-null; smallest non-null values."""
    return smallest_per_key(cleaned, ["order_id", "payment_sequential"], PAYMENT_COLUMNS)


def _days_between(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(86_400_000_000.0)


def delivery_time_by_state(cleaned: DataFrame) -> DataFrame:
    """Per customer state (NULL is a group): delivered orders and delivery days (avg, median, max).

    The exact median is bracketed by a quantile sketch, so a state holding
    most orders never gathers all its delivery times in one task.
    """
    delivered = (
        resolved_orders(cleaned)
        .where((F.col("status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
        .select("customer_state", _days_between("order_date", "order_delivered_customer_date").alias("days"))
    )
    stats = delivered.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.avg("days").alias("avg_days"), F.max("days").alias("max_days")
    )
    medians = grouped_median(delivered, ["customer_state"], "days", "median_days")
    # eqNullSafe: the NULL state is a group of its own.
    joined = stats.join(medians, stats["customer_state"].eqNullSafe(medians["customer_state"]))
    return joined.select(stats["customer_state"], "delivered_orders", "avg_days", "median_days", "max_days")


def late_delivery_rate_by_month(cleaned: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, those delivered after the estimate, and the share."""
    counted = resolved_orders(cleaned).where(
        (F.col("status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return (
        counted.groupBy(month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if(late).alias("late_orders"))
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )


def seller_shipping_sla(cleaned: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier after the line's shipping limit, and the share."""
    lines = sales_lines(cleaned, extra_order=["order_delivered_carrier_date"], extra_line=["shipping_limit_date"])
    checked = lines.where(
        F.col("seller_id").isNotNull()
        & F.col("shipping_limit_date").isNotNull()
        & F.col("order_delivered_carrier_date").isNotNull()
    )
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return (
        checked.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("checked_lines"), F.count_if(late).alias("late_lines"))
        .withColumn("late_share", F.col("late_lines") / F.col("checked_lines"))
    )


def payment_type_mix(cleaned: DataFrame) -> DataFrame:
    """Per payment type (NULL is a group): payments, orders, total value and average installments."""
    return resolved_payments(cleaned).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )


def order_payment_reconciliation(cleaned: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per order with lines: line prices plus freight against payments, flagging mismatches."""
    items = sales_lines(cleaned).groupBy("order_id").agg(
        F.sum(F.col("sales_price") + F.coalesce(F.col("freight_value"), F.lit(0.0))).alias("items_total")
    )
    paid = resolved_payments(cleaned).groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    out = items.join(paid, "order_id", "left").select(
        "order_id", "items_total", F.coalesce(F.col("_paid"), F.lit(0.0)).alias("paid_total")
    )
    diff = F.col("paid_total") - F.col("items_total")
    return out.withColumn("difference", diff).withColumn("mismatch", F.abs(diff) > tolerance)


def canceled_order_rate_by_month(feed: DataFrame) -> DataFrame:
    """Per purchase month of the raw feed: orders, cancelled orders and their share.

    Works before cleaning (cancelled orders are filtered out there); status
    compares trimmed and lower-cased.
    """
    rows = feed.select(
        "order_id",
        strict_timestamp("order_purchase_timestamp").alias("ts"),
        (F.lower(strip_whitespace("order_status")) == "canceled").alias("canceled"),
    ).where(F.col("order_id").isNotNull() & F.col("ts").isNotNull())
    per_order = rows.groupBy("order_id").agg(
        F.min("ts").alias("ts"), F.coalesce(F.max(F.col("canceled").cast("int")), F.lit(0)).alias("c")
    )
    return (
        per_order.groupBy(month_start("ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("c").cast("bigint").alias("canceled_orders"))
        .withColumn("canceled_share", F.col("canceled_orders") / F.col("orders"))
    )


def dim_customer_link(cleaned: DataFrame) -> DataFrame:
    """customer_id -> customer_unique_id, the link no layout table carries."""
    return (
        cleaned.where(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("customer_unique_id").alias("customer_unique_id"))
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables.
# ---------------------------------------------------------------------------


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(read_table(spark, data_dir, "order_feed"))


def delivery_time_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_time_by_state(_cleaned(spark, data_dir))


def late_delivery_rate_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_delivery_rate_by_month(_cleaned(spark, data_dir))


def seller_shipping_sla_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_shipping_sla(_cleaned(spark, data_dir))


def payment_type_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_type_mix(_cleaned(spark, data_dir))


def order_payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_payment_reconciliation(_cleaned(spark, data_dir))


def canceled_order_rate_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return canceled_order_rate_by_month(read_table(spark, data_dir, "order_feed"))


def dim_customer_link_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_customer_link(_cleaned(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_ORDERS_CTE = f"""clean_sales AS ({CLEAN_SALES_SQL}),
orders AS (SELECT order_id, {", ".join(f"min({c}) AS {c}" for c in ORDER_COLUMNS)}
           FROM clean_sales GROUP BY order_id)"""

_PAYMENTS_CTE = f"""payments AS (SELECT order_id, payment_sequential, {", ".join(f"min({c}) AS {c}" for c in PAYMENT_COLUMNS)}
           FROM clean_sales WHERE payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential)"""

_DAYS = "(epoch_us(order_delivered_customer_date) - epoch_us(order_date)) / 86400000000.0"

DELIVERY_TIME_BY_STATE_SQL = f"""
WITH {_ORDERS_CTE}
SELECT customer_state, count(*) AS delivered_orders, avg({_DAYS}) AS avg_days,
       median({_DAYS}) AS median_days, max({_DAYS}) AS max_days
FROM orders WHERE status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY customer_state
"""

LATE_DELIVERY_RATE_BY_MONTH_SQL = f"""
WITH {_ORDERS_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS delivered_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) / count(*) AS late_share
FROM orders WHERE status = 'delivered' AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1
"""

SELLER_SHIPPING_SLA_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
clean_sales AS ({CLEAN_SALES_SQL}),
lim AS (SELECT order_id, order_item_id, min(shipping_limit_date) AS lim FROM clean_sales
        WHERE order_item_id IS NOT NULL GROUP BY 1, 2),
car AS (SELECT order_id, min(order_delivered_carrier_date) AS car FROM clean_sales GROUP BY 1),
chk AS (SELECT l.seller_id, lim.lim, car.car FROM lines l JOIN lim USING (order_id, order_item_id)
        JOIN car USING (order_id)
        WHERE l.seller_id IS NOT NULL AND lim.lim IS NOT NULL AND car.car IS NOT NULL)
SELECT seller_id, count(*) AS checked_lines, count(*) FILTER (WHERE car > lim) AS late_lines,
       count(*) FILTER (WHERE car > lim) / count(*) AS late_share
FROM chk GROUP BY seller_id
"""

PAYMENT_TYPE_MIX_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}), {_PAYMENTS_CTE}
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       sum(payment_value) AS total_value, avg(payment_installments) AS avg_installments
FROM payments GROUP BY payment_type
"""

ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
clean_sales AS ({CLEAN_SALES_SQL}), {_PAYMENTS_CTE},
items AS (SELECT order_id, sum(sales_price + coalesce(freight_value, 0.0)) AS items_total FROM lines GROUP BY 1),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY 1)
SELECT order_id, items_total, coalesce(paid, 0.0) AS paid_total,
       coalesce(paid, 0.0) - items_total AS difference,
       abs(coalesce(paid, 0.0) - items_total) > 0.01 AS mismatch
FROM items LEFT JOIN paid USING (order_id)
"""

CANCELED_ORDER_RATE_BY_MONTH_SQL = f"""
WITH r AS (
  SELECT order_id, {timestamp_sql('order_purchase_timestamp')} AS ts,
         lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) = 'canceled' AS canceled
  FROM order_feed),
o AS (SELECT order_id, min(ts) AS ts, coalesce(max(CAST(canceled AS INTEGER)), 0) AS c
      FROM r WHERE order_id IS NOT NULL AND ts IS NOT NULL GROUP BY order_id)
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS orders, CAST(sum(c) AS BIGINT) AS canceled_orders,
       sum(c) / count(*) AS canceled_share
FROM o GROUP BY 1
"""

DIM_CUSTOMER_LINK_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL})
SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM clean_sales
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY customer_id
"""
