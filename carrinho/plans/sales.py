"""Sales lines and the sales metrics built on them.

``sales_lines`` resolves the cleaned feed to one row per order line: a line
repeats once per payment and review in the feed, and repeated rows may
disagree, so every value is the smallest non-null one among the rows it
covers (order-level values over the order's rows, line-level values over
the line's rows). All metrics below count each line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrinho.functions.parse import month_start
from carrinho.operators.ranking import grouped_median, top_k_per_group_with_ties, top_k_with_ties
from carrinho.plans.etl import clean_sales, clean_sales_sql
from carrinho.session import new_work_dir
from carrinho.sources.files import read_table

ORDER_LEVEL = ["order_date", "status", "customer_unique_id", "customer_state"]
LINE_LEVEL = ["product_id", "seller_id", "seller_state", "product_category_name_english", "sales_price", "freight_value"]
LINE_COLUMNS = ["order_id", "order_item_id"] + ORDER_LEVEL + LINE_LEVEL


def sales_lines(cleaned: DataFrame, extra_order: list[str] = (), extra_line: list[str] = ()) -> DataFrame:
    """One row per (order_id, order_item_id) of the cleaned feed, values resolved.

    ``extra_order`` / ``extra_line`` resolve more columns the same way.
    Plan: one partially aggregated shuffle to (order, line) - rows without a
    line number are kept as the order's own group so they still count for
    order-level values - then one window over each order's line rows.
    """
    order_cols = ORDER_LEVEL + [c for c in extra_order if c not in ORDER_LEVEL]
    line_cols = LINE_LEVEL + [c for c in extra_line if c not in LINE_LEVEL]
    per_line = (
        cleaned.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "order_item_id")
        .agg(*[F.min(c).alias(c) for c in order_cols + line_cols])
    )
    # Order-level values over the order's line rows. The window sees one row
    # per line (payment and review copies are already collapsed) and reuses
    # the scan; a self-join would scan and shuffle the raw rows twice.
    order = Window.partitionBy("order_id")
    return per_line.select(
        "order_id",
        "order_item_id",
        *[F.min(c).over(order).alias(c) for c in order_cols],
        *line_cols,
    ).where(F.col("order_item_id").isNotNull())


def with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", month_start("order_date"))


def monthly_sales_totals(lines: DataFrame) -> DataFrame:
    """Per purchase month: orders, lines, revenue (prices, freight excluded) and freight."""
    return (
        with_month(lines)
        .groupBy("month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_price").alias("revenue"),
            F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"),
        )
    )


def sales_cube(lines: DataFrame) -> DataFrame:
    """Sales by month, customer state and English category, with every subtotal.

    ``all_months``, ``all_states`` and ``all_categories`` mark the totalled
    dimensions, whose columns are then NULL; NULL with false is the group of
    unknown values. An order has one month, state and customer but may span
    categories, so lines are first summed once per order and category and once
    per order. Orders are then plain row counts, and only customers need a
    distinct count.
    """
    dims = ["month", "customer_state", "product_category_name_english"]
    order = ["order_id", "month", "customer_state", "customer_unique_id"]
    both = F.explode(F.array(F.lit(False), F.lit(True))).alias("all_categories")
    category = F.when(~F.col("all_categories"), F.col(dims[2])).alias(dims[2])
    per_order = (
        with_month(lines)
        .select("*", both)
        .select(*order, category, "all_categories", "sales_price", "freight_value")
        .groupBy(*order, dims[2], "all_categories")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )
    m, s, rest = F.col(dims[0]), F.col(dims[1]), [F.col(dims[2]), F.col("all_categories")]
    cube = per_order.groupingSets([[m, s, *rest], [m, *rest], [s, *rest], rest], m, s, *rest).agg(
        F.grouping(dims[0]).cast("boolean").alias("all_months"),
        F.grouping(dims[1]).cast("boolean").alias("all_states"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum("freight"), F.lit(0.0)).alias("freight"),
    )
    return cube.select(
        *dims, "all_months", "all_states", "all_categories", "orders", "customers", "lines", "revenue", "freight"
    )


def sales_by_category_month(lines: DataFrame) -> DataFrame:
    """Per (month, English category; NULL is a group): lines and revenue."""
    return (
        with_month(lines)
        .groupBy("month", "product_category_name_english")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_price").alias("revenue"))
    )


def seller_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Per (seller, month): distinct orders, lines and revenue."""
    return (
        with_month(lines)
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_price").alias("revenue"),
        )
    )


def top_sellers_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """Sellers ranked by revenue over the whole history; ties at rank k all kept."""
    per_seller = (
        lines.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_price").alias("revenue"))
    )
    return top_k_with_ties(per_seller, "revenue", k).select("seller_id", "lines", "revenue", "rank")


def top_products_by_units(lines: DataFrame, k: int = 20) -> DataFrame:
    """Products ranked by units (one unit per line); ties at rank k all kept."""
    per_product = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("sales_price").alias("revenue"))
    )
    return top_k_with_ties(per_product, "units", k).select("product_id", "units", "revenue", "rank")


def top_categories_per_state(lines: DataFrame, k: int = 3) -> DataFrame:
    """Per customer state, the categories with the most revenue; ties at rank k all kept."""
    per_pair = (
        lines.where(F.col("customer_state").isNotNull() & F.col("product_category_name_english").isNotNull())
        .groupBy("customer_state", "product_category_name_english")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_price").alias("revenue"))
    )
    # A state's window holds one row per category: bounded by the category list.
    return top_k_per_group_with_ties(per_pair, ["customer_state"], "revenue", k).select(
        "customer_state", "product_category_name_english", "lines", "revenue", "rank"
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.to_date("order_date").alias("day")).agg(
        F.sum("sales_price").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def running_daily_sales(lines: DataFrame) -> DataFrame:
    """Per day with lines: revenue and the running total since the first day.

    The window runs over one row per calendar day, a table bounded by the
    calendar span rather than by the data volume.
    """
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_sales(lines).select("day", "revenue", F.sum("revenue").over(upto).alias("cumulative_revenue"))


def rolling_7day_sales(lines: DataFrame) -> DataFrame:
    """Per day with lines: revenue, and revenue and lines over the 7 calendar days ending that day."""
    days = daily_sales(lines).withColumn("_d", F.unix_date("day"))
    week = Window.orderBy("_d").rangeBetween(-6, 0)
    return days.select(
        "day",
        "revenue",
        F.sum("revenue").over(week).alias("revenue_7d"),
        F.sum("lines").over(week).cast("bigint").alias("lines_7d"),
    )


def category_yoy_growth(lines: DataFrame) -> DataFrame:
    """Per (category, month): revenue against the same month a year earlier, where that was positive."""
    per = (
        with_month(lines)
        .where(F.col("product_category_name_english").isNotNull())
        .groupBy("product_category_name_english", "month")
        .agg(F.sum("sales_price").alias("revenue"))
    )
    prior = per.select(
        "product_category_name_english",
        F.add_months("month", 12).alias("month"),
        F.col("revenue").alias("prior_revenue"),
    ).where(F.col("prior_revenue") > 0)
    return per.join(prior, ["product_category_name_english", "month"]).select(
        "product_category_name_english",
        "month",
        "revenue",
        "prior_revenue",
        (F.col("revenue") / F.col("prior_revenue") - 1).alias("growth"),
    )


def orders_by_weekday_hour(lines: DataFrame) -> DataFrame:
    """Orders and revenue per (weekday 1=Monday..7=Sunday, hour) of purchase."""
    orders = lines.groupBy("order_id").agg(F.min("order_date").alias("order_date"), F.sum("sales_price").alias("revenue"))
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(
            (F.weekday("order_date") + 1).cast("int").alias("weekday"),
            F.hour("order_date").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )


def product_price_history(lines: DataFrame) -> DataFrame:
    """Per (product, month): lines and min, max, average price."""
    return (
        with_month(lines)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("sales_price").alias("min_price"),
            F.max("sales_price").alias("max_price"),
            F.avg("sales_price").alias("avg_price"),
        )
    )


def price_outlier_lines(lines: DataFrame, min_lines: int = 5, factor: float = 3.0) -> DataFrame:
    """Lines priced above factor x or below 1/factor x their product's median price.

    The exact median (mean of the two middle values for an even count) is
    bracketed by a quantile sketch, so a best-selling product never gathers
    all its prices in one task.
    """
    prices = lines.where(F.col("product_id").isNotNull())
    counts = prices.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines")).where(F.col("_lines") >= min_lines)
    medians = grouped_median(prices.join(counts, "product_id", "left_semi"), ["product_id"], "sales_price", "median_price")
    out = prices.join(medians, "product_id").where(
        (F.col("sales_price") > factor * F.col("median_price")) | (F.col("sales_price") < F.col("median_price") / factor)
    )
    return out.select("order_id", "order_item_id", "product_id", "sales_price", "median_price")


def interstate_shipping_matrix(lines: DataFrame) -> DataFrame:
    """Lines and revenue per (seller state, customer state)."""
    return (
        lines.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
        .groupBy("seller_state", "customer_state")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_price").alias("revenue"))
    )


def multi_seller_orders(lines: DataFrame) -> DataFrame:
    """Orders whose lines come from two or more sellers."""
    return (
        lines.groupBy("order_id")
        .agg(
            F.count_distinct("seller_id").alias("sellers"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_price").alias("revenue"),
        )
        .where(F.col("sellers") >= 2)
    )


def freight_ratio_by_state(lines: DataFrame) -> DataFrame:
    """Per customer state: freight against merchandise value (NULL when revenue is 0)."""
    per = (
        lines.where(F.col("customer_state").isNotNull() & F.col("freight_value").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("freight_value").alias("freight"),
            F.sum("sales_price").alias("revenue"),
        )
    )
    return per.withColumn(
        "freight_ratio", F.when(F.col("revenue") != 0, F.col("freight") / F.col("revenue"))
    )


def write_items_by_month(lines: DataFrame, path: str) -> DataFrame:
    """Write lines as Parquet partitioned by purchase month ('yyyy-MM'), replacing only those months.

    Returns (purchase_month, row_count) read back from the written folders.
    """
    spark = lines.sparkSession
    out = lines.withColumn("purchase_month", F.date_format("order_date", "yyyy-MM"))
    # Cluster rows by month so each folder gets few files; adaptive execution
    # splits a month too large for one task (such as the November peak).
    (
        out.hint("rebalance", "purchase_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("purchase_month")
        .parquet(path)
    )
    # The schema is given because a folder without months holds no file to take it from.
    written = spark.read.schema(out.schema).parquet(path)
    return written.groupBy("purchase_month").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables.
# ---------------------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_lines(clean_sales(read_table(spark, data_dir, "order_feed")))


def sales_lines_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir)


def monthly_sales_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_totals(_lines(spark, data_dir))


def sales_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cube to a folder of final metrics and return it read back."""
    path = new_work_dir(spark, "final_metrics")
    sales_cube(_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sales_by_category_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_category_month(_lines(spark, data_dir))


def seller_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_monthly_revenue(_lines(spark, data_dir))


def top_sellers_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_sellers_by_revenue(_lines(spark, data_dir))


def top_products_by_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_units(_lines(spark, data_dir))


def top_categories_per_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories_per_state(_lines(spark, data_dir))


def running_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_daily_sales(_lines(spark, data_dir))


def rolling_7day_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_sales(_lines(spark, data_dir))


def category_yoy_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_yoy_growth(_lines(spark, data_dir))


def orders_by_weekday_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_by_weekday_hour(_lines(spark, data_dir))


def product_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_price_history(_lines(spark, data_dir))


def price_outlier_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_outlier_lines(_lines(spark, data_dir))


def interstate_shipping_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return interstate_shipping_matrix(_lines(spark, data_dir))


def multi_seller_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_seller_orders(_lines(spark, data_dir))


def freight_ratio_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return freight_ratio_by_state(_lines(spark, data_dir))


def write_items_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_items_by_month(_lines(spark, data_dir), new_work_dir(spark, "items_by_month"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

def sales_lines_sql(source: str = "order_feed") -> str:
    """sales_lines_enriched over a feed-shaped ``source``."""
    return f"""
WITH clean_sales AS ({clean_sales_sql(source)}),
o AS (SELECT order_id, min(order_date) AS order_date, min(status) AS status,
             min(customer_unique_id) AS customer_unique_id, min(customer_state) AS customer_state
      FROM clean_sales GROUP BY order_id),
l AS (SELECT order_id, order_item_id, min(product_id) AS product_id, min(seller_id) AS seller_id,
             min(seller_state) AS seller_state,
             min(product_category_name_english) AS product_category_name_english,
             min(sales_price) AS sales_price, min(freight_value) AS freight_value
      FROM clean_sales WHERE order_item_id IS NOT NULL GROUP BY order_id, order_item_id)
SELECT l.order_id, l.order_item_id, o.order_date, o.status, o.customer_unique_id, o.customer_state,
       l.product_id, l.seller_id, l.seller_state, l.product_category_name_english, l.sales_price, l.freight_value
FROM l JOIN o USING (order_id)
"""


SALES_LINES_SQL = sales_lines_sql()


def _with_lines(body: str) -> str:
    return f"WITH lines AS ({SALES_LINES_SQL})\n{body}"


MONTHLY_SALES_BODY = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT order_id) AS orders,
       count(*) AS lines, sum(sales_price) AS revenue, coalesce(sum(freight_value), 0.0) AS freight
FROM lines GROUP BY 1
"""
MONTHLY_SALES_TOTALS_SQL = _with_lines(MONTHLY_SALES_BODY)

SALES_CUBE_BODY = """
SELECT month, customer_state, product_category_name_english, grouping(month) = 1 AS all_months,
       grouping(customer_state) = 1 AS all_states, grouping(product_category_name_english) = 1 AS all_categories,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers, count(*) AS lines,
       sum(sales_price) AS revenue, coalesce(sum(freight_value), 0.0) AS freight
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM lines) l
GROUP BY CUBE (month, customer_state, product_category_name_english) HAVING count(*) > 0
"""
SALES_CUBE_SQL = _with_lines(SALES_CUBE_BODY)

SALES_BY_CATEGORY_MONTH_SQL = _with_lines("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_category_name_english,
       count(*) AS lines, sum(sales_price) AS revenue
FROM lines GROUP BY 1, 2
""")

SELLER_MONTHLY_REVENUE_SQL = _with_lines("""
SELECT seller_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT order_id) AS orders,
       count(*) AS lines, sum(sales_price) AS revenue
FROM lines WHERE seller_id IS NOT NULL GROUP BY 1, 2
""")

TOP_SELLERS_BY_REVENUE_SQL = _with_lines("""
SELECT * FROM (
  SELECT seller_id, count(*) AS lines, sum(sales_price) AS revenue,
         CAST(rank() OVER (ORDER BY sum(sales_price) DESC) AS INTEGER) AS rank
  FROM lines WHERE seller_id IS NOT NULL GROUP BY seller_id) t
WHERE rank <= 10
""")

TOP_PRODUCTS_BY_UNITS_SQL = _with_lines("""
SELECT * FROM (
  SELECT product_id, count(*) AS units, sum(sales_price) AS revenue,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM lines WHERE product_id IS NOT NULL GROUP BY product_id) t
WHERE rank <= 20
""")

TOP_CATEGORIES_PER_STATE_SQL = _with_lines("""
SELECT * FROM (
  SELECT customer_state, product_category_name_english, count(*) AS lines, sum(sales_price) AS revenue,
         CAST(rank() OVER (PARTITION BY customer_state ORDER BY sum(sales_price) DESC) AS INTEGER) AS rank
  FROM lines WHERE customer_state IS NOT NULL AND product_category_name_english IS NOT NULL
  GROUP BY 1, 2) t
WHERE rank <= 3
""")

RUNNING_DAILY_SALES_SQL = _with_lines("""
SELECT day, revenue, sum(revenue) OVER (ORDER BY day) AS cumulative_revenue
FROM (SELECT CAST(order_date AS DATE) AS day, sum(sales_price) AS revenue FROM lines GROUP BY 1) d
""")

ROLLING_7DAY_SALES_SQL = _with_lines("""
SELECT day, revenue,
       sum(revenue) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS revenue_7d,
       CAST(sum(lines) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS lines_7d
FROM (SELECT CAST(order_date AS DATE) AS day, sum(sales_price) AS revenue, count(*) AS lines FROM lines GROUP BY 1) d
""")

CATEGORY_YOY_GROWTH_SQL = _with_lines("""
, per AS (SELECT product_category_name_english, CAST(date_trunc('month', order_date) AS DATE) AS month,
                 sum(sales_price) AS revenue
          FROM lines WHERE product_category_name_english IS NOT NULL GROUP BY 1, 2)
SELECT a.product_category_name_english, a.month, a.revenue, b.revenue AS prior_revenue,
       a.revenue / b.revenue - 1 AS growth
FROM per a JOIN per b ON a.product_category_name_english = b.product_category_name_english
 AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
WHERE b.revenue > 0
""").replace("\n, per AS", ", per AS")

ORDERS_BY_WEEKDAY_HOUR_SQL = _with_lines("""
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(hour(order_date) AS INTEGER) AS hour,
       count(*) AS orders, sum(revenue) AS revenue
FROM (SELECT order_id, min(order_date) AS order_date, sum(sales_price) AS revenue FROM lines GROUP BY order_id) o
WHERE order_date IS NOT NULL
GROUP BY 1, 2
""")

PRODUCT_PRICE_HISTORY_SQL = _with_lines("""
SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       min(sales_price) AS min_price, max(sales_price) AS max_price, avg(sales_price) AS avg_price
FROM lines WHERE product_id IS NOT NULL GROUP BY 1, 2
""")

PRICE_OUTLIER_LINES_SQL = _with_lines("""
, m AS (SELECT product_id, median(sales_price) AS median_price FROM lines
        WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 5)
SELECT l.order_id, l.order_item_id, l.product_id, l.sales_price, m.median_price
FROM lines l JOIN m USING (product_id)
WHERE l.sales_price > 3 * m.median_price OR l.sales_price < m.median_price / 3
""").replace("\n, m AS", ", m AS")

INTERSTATE_SHIPPING_MATRIX_SQL = _with_lines("""
SELECT seller_state, customer_state, count(*) AS lines, sum(sales_price) AS revenue
FROM lines WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL GROUP BY 1, 2
""")

MULTI_SELLER_ORDERS_SQL = _with_lines("""
SELECT order_id, count(DISTINCT seller_id) AS sellers, count(*) AS lines, sum(sales_price) AS revenue
FROM lines GROUP BY order_id HAVING count(DISTINCT seller_id) >= 2
""")

FREIGHT_RATIO_BY_STATE_SQL = _with_lines("""
SELECT customer_state, count(*) AS lines, sum(freight_value) AS freight, sum(sales_price) AS revenue,
       CASE WHEN sum(sales_price) <> 0 THEN sum(freight_value) / sum(sales_price) END AS freight_ratio
FROM lines WHERE customer_state IS NOT NULL AND freight_value IS NOT NULL GROUP BY customer_state
""")

WRITE_ITEMS_BY_MONTH_SQL = _with_lines("""
SELECT strftime(order_date, '%Y-%m') AS purchase_month, count(*) AS row_count FROM lines GROUP BY 1
""")
