"""Reports that follow sellers, customers and products through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrinho.functions.parse import strip_whitespace
from carrinho.layout import REQUIRED_COLUMNS
from carrinho.operators.asof import latest_event
from carrinho.operators.cleaning import drop_missing
from carrinho.operators.sequence import neighbour_in_group
from carrinho.plans.etl import PARSED_FEED_SQL, clean_sales, parse_feed
from carrinho.plans.sales import SALES_LINES_SQL, sales_lines
from carrinho.plans.scorecards import canceled_lines
from carrinho.sources.files import read_table

VISIT_GAP = "30 minutes"


def canceled_line_last_price(feed: DataFrame) -> DataFrame:
    """Each cancelled line beside the last fulfilled sale of its product before it.

    Of several sales at that time the cheapest counts. Lines without a product
    or an earlier sale have no ``last_sold_at`` and ``last_price``.
    """
    fulfilled = sales_lines(clean_sales(feed))
    columns = ["order_id", "order_item_id", "product_id", "order_date", F.col("sales_price").alias("canceled_price")]
    sales = fulfilled.groupBy("product_id", "order_date").agg(F.min("sales_price").alias("sales_price"))
    found = latest_event(canceled_lines(feed, fulfilled).select(*columns), sales, "product_id", "order_date")
    last = [F.col("event.order_date").alias("last_sold_at"), F.col("event.sales_price").alias("last_price")]
    return found.select(*found.columns[:-1], *last)


def seller_open_orders_by_hour(feed: DataFrame) -> DataFrame:
    """Per seller and clock hour with a change: orders opened and closed in it, and those open at its end.

    An order is open from its purchase until the carrier has it. Cancelled and
    unavailable orders do not count, nor do those said to be on their way
    without a hand-over date, or handed over before they were bought.
    """
    state = F.lower(strip_whitespace("status"))
    rows = drop_missing(parse_feed(feed), REQUIRED_COLUMNS).where(state.isNotNull() & ~state.isin("canceled", "unavailable"))
    per_seller = rows.groupBy("order_id", "seller_id").agg(
        F.min("order_date").alias("opened"),
        F.min("order_delivered_carrier_date").alias("closed"),
        F.bool_or(state.isin("shipped", "delivered")).alias("sent"),
    )
    order = Window.partitionBy("order_id")  # a row per seller of the order
    orders = per_seller.select(
        "seller_id", F.min("opened").over(order).alias("opened"), F.min("closed").over(order).alias("closed"), F.max("sent").over(order).alias("sent")
    ).where("seller_id is not null and case when closed is null then not sent else closed >= opened end")
    changes = F.array(
        F.struct(F.col("opened").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("closed").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    hours = (
        orders.select("seller_id", F.inline(changes))
        .where("at is not null")
        .groupBy("seller_id", F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour"))
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    upto = Window.partitionBy("seller_id").orderBy("hour")  # at most a row per hour of the calendar
    return hours.withColumn("open_orders", F.sum(F.col("opened") - F.col("closed")).over(upto))


def customer_visits(events: DataFrame, gap: str = VISIT_GAP) -> DataFrame:
    """Visits of each user: runs of events with at most ``gap`` between neighbours, and the purchases in them.

    Events without a user or time are left out, and an event counts once per
    visit. A user with a huge share of the events spans many tasks.
    """
    seen = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", "ts", "event_id", "event_type")
    times = neighbour_in_group(seen.select("user_id", "ts").distinct(), ["user_id"], ["ts"], ["ts"])
    pause = F.expr(f"ts > prev_ts + interval {gap}")
    starts = times.where(F.col("prev_ts").isNull() | pause).select("user_id", "ts")
    visits = latest_event(seen, starts, "user_id", "ts", strict=False)
    return visits.groupBy("user_id", F.col("event.ts").alias("started_at")).agg(
        F.max("ts").alias("ended_at"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("event_id"))).alias("purchases"),
    )


def customer_return_curve(lines: DataFrame) -> DataFrame:
    """Share of customers who have not bought again, by days since their first order (Kaplan-Meier estimate).

    Customers with a single order count as long as they could be watched: up
    to the last day with sales.
    """
    orders = lines.where("customer_unique_id is not null").groupBy("customer_unique_id", "order_id").agg(F.min("order_date").alias("at"))
    first = orders.groupBy("customer_unique_id").agg(F.min(F.struct("at", "order_id")).alias("first"))
    later = orders.join(first, "customer_unique_id").where("order_id <> first.order_id")
    second = later.groupBy("customer_unique_id").agg(F.min("at").alias("second"))
    last_day = lines.agg(F.max("order_date").alias("last_day"))
    watched = first.join(second, "customer_unique_id", "left").join(F.broadcast(last_day))  # one row
    days = F.datediff(F.coalesce("second", "last_day"), F.col("first.at"))
    per_day = watched.groupBy(days.alias("days")).agg(F.count("*").alias("customers"), F.count("second").alias("returned"))
    # One row per day from here on.
    from_day = Window.orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    curve = per_day.withColumn("at_risk", F.sum("customers").over(from_day)).where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return curve.select("days", "at_risk", "returned", stayed.alias("not_returned_share"))


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables.
# ---------------------------------------------------------------------------


def canceled_line_last_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return canceled_line_last_price(read_table(spark, data_dir, "order_feed"))


def seller_open_orders_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_open_orders_by_hour(read_table(spark, data_dir, "order_feed"))


def customer_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_visits(read_table(spark, data_dir, "events"))


def customer_return_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_return_curve(sales_lines(clean_sales(read_table(spark, data_dir, "order_feed"))))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_COMPLETE_SQL = f"""
SELECT *, lower(trim(status)) AS state FROM ({PARSED_FEED_SQL}) p
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
  AND sales_price IS NOT NULL AND NOT isnan(sales_price)
"""

CANCELED_LINE_LAST_PRICE_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
raw AS (SELECT * FROM ({_COMPLETE_SQL}) c WHERE state = 'canceled'),
o AS (SELECT order_id, min(order_date) AS order_date FROM raw GROUP BY 1),
c AS (SELECT order_id, order_item_id, min(product_id) AS product_id, min(sales_price) AS canceled_price
      FROM raw WHERE order_item_id IS NOT NULL GROUP BY 1, 2)
SELECT c.order_id, c.order_item_id, c.product_id, o.order_date, c.canceled_price,
       s.order_date AS last_sold_at, s.sales_price AS last_price
FROM c JOIN o USING (order_id) ANTI JOIN lines USING (order_id, order_item_id)
LEFT JOIN LATERAL (SELECT l.order_date, l.sales_price FROM lines l
                   WHERE l.product_id = c.product_id AND l.order_date < o.order_date
                   ORDER BY l.order_date DESC, l.sales_price LIMIT 1) s ON true
"""

SELLER_OPEN_ORDERS_BY_HOUR_SQL = f"""
WITH rows AS (SELECT * FROM ({_COMPLETE_SQL}) c WHERE state IS NOT NULL AND state NOT IN ('canceled', 'unavailable')),
o AS (SELECT order_id, min(order_date) AS opened, min(order_delivered_carrier_date) AS closed,
             bool_or(state IN ('shipped', 'delivered')) AS sent FROM rows GROUP BY 1),
p AS (SELECT DISTINCT order_id, seller_id FROM rows WHERE seller_id IS NOT NULL),
k AS (SELECT seller_id, opened, closed FROM p JOIN o USING (order_id)
      WHERE CASE WHEN closed IS NULL THEN NOT sent ELSE closed >= opened END),
e AS (SELECT seller_id, date_trunc('hour', opened) AS hour, 1 AS o, 0 AS c FROM k
      UNION ALL SELECT seller_id, date_trunc('hour', closed), 0, 1 FROM k WHERE closed IS NOT NULL),
h AS (SELECT seller_id, hour, sum(o) AS opened, sum(c) AS closed FROM e GROUP BY 1, 2)
SELECT *, sum(opened - closed) OVER (PARTITION BY seller_id ORDER BY hour) AS open_orders FROM h
"""

CUSTOMER_VISITS_SQL = """
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS starts FROM e),
v AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM s)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
"""

CUSTOMER_RETURN_CURVE_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
o AS (SELECT DISTINCT customer_unique_id, order_id, order_date FROM lines WHERE customer_unique_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_date, order_id) AS n FROM o),
c AS (SELECT min(order_date) FILTER (WHERE n = 1) AS a, min(order_date) FILTER (WHERE n = 2) AS b
      FROM r GROUP BY customer_unique_id),
d AS (SELECT date_diff('day', a::DATE, coalesce(b, (SELECT max(order_date) FROM lines))::DATE) AS days,
             b IS NOT NULL AS came FROM c),
k AS (SELECT days, count(*) FILTER (WHERE came) AS returned,
             (SELECT count(*) FROM d x WHERE x.days >= d.days) AS at_risk FROM d GROUP BY days HAVING returned > 0)
SELECT days, at_risk, returned,
       (SELECT product(1 - y.returned / y.at_risk) FROM k y WHERE y.days <= k.days) AS not_returned_share
FROM k
"""
