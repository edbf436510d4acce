"""Streaming ingest and running metrics over arriving feed files.

Every query reads a folder as a file stream with a fixed schema (no
inference), keeps its progress and state in a checkpoint folder, and writes
exactly once: the file sink commits through its own log, and
``foreachBatch`` sinks overwrite only their own ``batch_id`` partition, so a
batch replayed after a failure replaces what it wrote before. Stopping and
restarting a query with the same checkpoint resumes where it left off.

State (seen change ids, seen order keys, per-line minimums) lives in the
streaming state store; for large state configure the RocksDB provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrinho.functions.parse import strip_whitespace
from carrinho.layout import FEED_SCHEMA, UPDATE_SCHEMA
from carrinho.plans.etl import clean_sales, clean_sales_sql, parse_feed, parsed_feed_sql
from carrinho.session import new_work_dir


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over ``folder`` (optionally only files matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def clean_updates_stream(updates: DataFrame) -> DataFrame:
    """Cleaned update rows, one per change_id across the whole stream (state: seen change ids)."""
    return clean_sales(updates).dropDuplicates(["change_id"])


def stream_clean_updates(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append cleaned, de-duplicated update rows to a Parquet table (exactly once)."""
    stream = read_stream(spark, source, UPDATE_SCHEMA, file_glob, max_files_per_trigger)
    writer = (
        clean_updates_stream(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return _run(writer, available_now)


def daily_order_counts_stream(feed: DataFrame) -> DataFrame:
    """Running distinct orders per (purchase day, status) of cleaned rows; no lateness cut-off."""
    keyed = clean_sales(feed).select(F.to_date("order_date").alias("order_day"), "status", "order_id")
    return keyed.dropDuplicates(["order_day", "status", "order_id"]).groupBy("order_day", "status").agg(
        F.count(F.lit(1)).alias("orders")
    )


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def stream_daily_order_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep per-(day, status) distinct order counts current; each batch logs the counts it changed."""
    stream = read_stream(spark, source, FEED_SCHEMA, file_glob, max_files_per_trigger)
    writer = (
        daily_order_counts_stream(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: _write_batch(df, bid, output))
    )
    return _run(writer, available_now)


def current_daily_order_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of each (day, status) from the change log."""
    log = spark.read.schema("order_day date, status string, orders bigint, batch_id bigint").parquet(output)
    return log.groupBy("order_day", "status").agg(F.max_by("orders", "batch_id").alias("orders"))


def line_state_stream(feed: DataFrame) -> DataFrame:
    """Per order line, the smallest seller id and price over every row received so far."""
    cleaned = clean_sales(feed).where(F.col("order_item_id").isNotNull())
    return cleaned.groupBy("order_id", "order_item_id").agg(
        F.min("seller_id").alias("seller_id"), F.min("sales_price").alias("sales_price")
    )


def stream_seller_revenue(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Track each order line's resolved seller and price; each batch logs the lines it changed.

    A line's copies (payments, reviews, re-sent rows) update one state entry,
    so they never add twice.
    """
    stream = read_stream(spark, source, FEED_SCHEMA, file_glob, max_files_per_trigger)
    writer = (
        line_state_stream(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: _write_batch(df, bid, output))
    )
    return _run(writer, available_now)


def current_seller_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Per seller: lines and revenue over the latest state of every line."""
    log = spark.read.schema(
        "order_id string, order_item_id int, seller_id string, sales_price double, batch_id bigint"
    ).parquet(output)
    lines = log.groupBy("order_id", "order_item_id").agg(
        F.max_by(F.struct("seller_id", "sales_price"), "batch_id").alias("s")
    )
    return (
        lines.where(F.col("s.seller_id").isNotNull())
        .groupBy(F.col("s.seller_id").alias("seller_id"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("s.sales_price").alias("revenue"))
    )


def handover_state_stream(updates: DataFrame) -> DataFrame:
    """Per order, its sellers' shipping limits and what each extract said of the hand-over.

    An order's state has one entry per distinct extract and seller, so re-sent
    rows do not add to it. Rows without an order only tell the time.
    """
    known = F.col("order_id").isNotNull()
    ended = F.coalesce(F.lower(strip_whitespace("status")).isin("canceled", "unavailable"), F.lit(False))
    limit = F.struct("seller_id", F.col("shipping_limit_date").alias("shipping_limit"))
    report = F.struct("extracted_at", F.col("order_delivered_carrier_date").alias("handed_over_at"), ended.alias("ended"))
    return parse_feed(updates).groupBy("order_id").agg(
        F.collect_set(F.when(known & F.col("seller_id").isNotNull() & F.col("shipping_limit_date").isNotNull(), limit)).alias("limits"),
        F.collect_set(F.when(known, report)).alias("reports"),
        F.max("extracted_at").alias("latest"),
    )


def stream_overdue_handovers(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Follow the hand-over of every order; each batch logs the orders it changed."""
    stream = read_stream(spark, source, UPDATE_SCHEMA, file_glob, max_files_per_trigger)
    writer = (
        handover_state_stream(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: _write_batch(df, bid, output))
    )
    return _run(writer, available_now)


def current_overdue_handovers(spark: SparkSession, output: str) -> DataFrame:
    """Alerts as of the latest extract: sellers not known to have handed an order over by their shipping limit.

    An alert appears once extracts are newer than the limit. Only what was
    extracted by the limit decides, so a late row can raise or withdraw it.
    """
    log = spark.read.schema(
        "order_id string, limits array<struct<seller_id: string, shipping_limit: timestamp_ntz>>, "
        "reports array<struct<extracted_at: timestamp_ntz, handed_over_at: timestamp_ntz, ended: boolean>>, "
        "latest timestamp_ntz, batch_id bigint"
    ).parquet(output)
    orders = log.where("order_id is not null").groupBy("order_id").agg(
        F.max_by(F.struct("limits", "reports"), "batch_id").alias("state")
    )
    pairs = orders.select("order_id", F.col("state.reports").alias("reports"), F.inline("state.limits"))
    pairs = pairs.groupBy("order_id", "seller_id").agg(
        F.min("shipping_limit").alias("shipping_limit"), F.any_value("reports").alias("reports")
    )
    in_time = F.filter("reports", lambda r: r["extracted_at"] <= F.col("shipping_limit"))
    settled = F.exists("in_time", lambda r: r["ended"] | F.coalesce(r["handed_over_at"] <= F.col("shipping_limit"), F.lit(False)))
    now = F.broadcast(log.agg(F.max("latest").alias("now")))  # one row
    return (
        pairs.join(now)
        .where("shipping_limit < now")
        .withColumn("in_time", in_time)
        .where((F.size("in_time") > 0) & ~settled)
        .select("order_id", "seller_id", "shipping_limit", F.array_min("reports.handed_over_at").alias("handed_over_at"))
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables: stream the folder's file to the end.
# ---------------------------------------------------------------------------


def _table(data_dir: str, name: str) -> str:
    # A file stream takes a single file only where its path is a pattern; folders match as well.
    return f"{data_dir}/{name}.parque[t]"


def stream_clean_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_clean_updates")
    stream_clean_updates(spark, _table(data_dir, "order_feed_updates"), f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table")


def stream_daily_order_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_daily_counts")
    stream_daily_order_counts(spark, _table(data_dir, "order_feed"), f"{work}/log", f"{work}/checkpoint")
    return current_daily_order_counts(spark, f"{work}/log")


def stream_seller_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_seller_revenue")
    stream_seller_revenue(spark, _table(data_dir, "order_feed"), f"{work}/log", f"{work}/checkpoint")
    return current_seller_revenue(spark, f"{work}/log")


def stream_overdue_handovers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_overdue_handovers")
    stream_overdue_handovers(spark, _table(data_dir, "order_feed_updates"), f"{work}/log", f"{work}/checkpoint")
    return current_overdue_handovers(spark, f"{work}/log")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the streams' final results over the whole input.
# ---------------------------------------------------------------------------

STREAM_CLEAN_UPDATES_SQL = f"SELECT DISTINCT * FROM ({clean_sales_sql('order_feed_updates', ['change_id', 'extracted_at'])}) c"

STREAM_DAILY_ORDER_COUNTS_SQL = f"""
SELECT CAST(order_date AS DATE) AS order_day, status, count(DISTINCT order_id) AS orders
FROM ({clean_sales_sql()}) c GROUP BY 1, 2
"""

STREAM_SELLER_REVENUE_SQL = f"""
WITH l AS (SELECT order_id, order_item_id, min(seller_id) AS seller_id, min(sales_price) AS sales_price
           FROM ({clean_sales_sql()}) c WHERE order_item_id IS NOT NULL GROUP BY 1, 2)
SELECT seller_id, count(*) AS lines, sum(sales_price) AS revenue FROM l WHERE seller_id IS NOT NULL GROUP BY 1
"""

STREAM_OVERDUE_HANDOVERS_SQL = f"""
WITH u AS (SELECT *, coalesce(lower(trim(status)) IN ('canceled', 'unavailable'), false) AS ended
           FROM ({parsed_feed_sql('order_feed_updates', ['extracted_at'])}) p WHERE order_id IS NOT NULL),
p AS (SELECT order_id, seller_id, min(shipping_limit_date) AS shipping_limit FROM u
      WHERE seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL GROUP BY 1, 2)
SELECT order_id, p.seller_id, shipping_limit, min(order_delivered_carrier_date) AS handed_over_at
FROM p JOIN u USING (order_id)
WHERE shipping_limit < (SELECT max(extracted_at) FROM order_feed_updates)
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE u.extracted_at <= shipping_limit) > 0
   AND count(*) FILTER (WHERE u.extracted_at <= shipping_limit
                          AND (ended OR coalesce(order_delivered_carrier_date <= shipping_limit, false))) = 0
"""
