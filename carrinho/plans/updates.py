"""Change extracts: deduplicate, merge into the feed, and upsert the keyed tables.

An order's *version* is all its update rows with one ``extracted_at``; the
latest version replaces all of the order's rows. Re-sent rows repeat with
the same ``change_id`` and count once; arrival order never matters because
versions compare by ``extracted_at``.

Upserts make the next version of a stored table from (old table minus touched
keys) plus (rows rebuilt for touched keys). The old version stays readable, and
is what the job starts from again if it stopped halfway. Applying the same
extracts again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrinho.functions.parse import month_start
from carrinho.layout import FEED_COLUMN_NAMES, TABLE_SPECS, TABLES_BY_NAME, TableSpec
from carrinho.operators.normalize import build_table, project_table
from carrinho.plans.etl import CLEAN_SALES_SQL, clean_sales, clean_sales_sql, normalized_tables, table_sql
from carrinho.plans.sales import MONTHLY_SALES_BODY, monthly_sales_totals, sales_lines, sales_lines_sql
from carrinho.session import materialize, new_work_dir
from carrinho.sources.files import read_table, run_concurrently
from carrinho.sources.versions import publish_tables, published_tables


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per change_id; copies of a change_id are identical, so any copy survives."""
    return updates.dropDuplicates(["change_id"])


def latest_versions(updates: DataFrame) -> DataFrame:
    """Update rows (deduplicated) of each non-null order's greatest extracted_at."""
    newest = updates.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max("extracted_at").alias("extracted_at"))
    return dedupe_updates(updates.join(newest, ["order_id", "extracted_at"], "left_semi"))


def touched_orders_of(updates: DataFrame) -> DataFrame:
    """The ids of the orders that the updates replace."""
    return updates.where(F.col("order_id").isNotNull()).select("order_id").distinct()


def merge_updates(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """The feed with each updated order's rows replaced by its latest version's rows.

    Feed rows with a NULL order_id or an order absent from the updates pass
    unchanged. Output has the feed's 40 columns and is a multiset.
    """
    latest = latest_versions(updates)
    touched = touched_orders_of(updates)
    # An anti join keeps NULL-key rows: they match no updated order.
    kept = feed.join(touched, "order_id", "left_anti").select(*FEED_COLUMN_NAMES)
    return kept.unionByName(latest.select(*FEED_COLUMN_NAMES))


def order_version_history(updates: DataFrame) -> DataFrame:
    """Per updated order: versions, first and last extract time, rows and status of the latest version."""
    rows = dedupe_updates(updates).where(F.col("order_id").isNotNull())
    per_version = rows.groupBy("order_id", "extracted_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("order_status").alias("_status")
    )
    return per_version.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.max_by("_rows", "extracted_at").alias("latest_rows"),
        F.max_by("_status", "extracted_at").alias("latest_status"),
    )


def upsert_by_order(spark: SparkSession, table_name: str, root: str, updates: DataFrame) -> DataFrame:
    """Apply update extracts to a table published under ``root`` and keyed by order_id, newest extract winning.

    Rows of orders touched by the extracts are rebuilt from the orders'
    latest versions (cleaned like the feed); every other stored row stays.
    An order whose latest version does not survive cleaning leaves the table.
    """
    spec = TABLES_BY_NAME[table_name]
    if spec.key != ("order_id",):
        raise ValueError(f"table {table_name!r} is not keyed by order_id")
    stored = published_tables(spark, root)
    rebuilt = build_table(clean_sales(latest_versions(updates).select(*FEED_COLUMN_NAMES)), spec)
    kept = stored[table_name].join(touched_orders_of(updates), "order_id", "left_anti")
    return publish_tables(spark, root, stored | {table_name: kept.unionByName(rebuilt)})[table_name]


def upsert_orders(spark: SparkSession, root: str, updates: DataFrame) -> DataFrame:
    """Upsert the published orders table (keyed by order_id) from update extracts."""
    return upsert_by_order(spark, "orders", root, updates)


def changed_sales(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Cleaned rows that the updates take away or bring: the updated orders' rows before and after."""
    before = feed.join(touched_orders_of(updates), "order_id", "left_semi").select(*FEED_COLUMN_NAMES)
    return clean_sales(before.unionByName(latest_versions(updates).select(*FEED_COLUMN_NAMES)))


def sales_around_updates(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Cleaned rows with their part in the update: ``state`` is kept, before or after.

    Kept and after make up the updated feed, before and after are the rows of
    :func:`changed_sales`. The feed is joined with the updated orders only once.
    """
    touched = touched_orders_of(updates).withColumn("touched", F.lit(True))
    state = F.when(F.col("touched"), "before").otherwise("kept").alias("state")
    old = feed.join(touched, "order_id", "left").select(*FEED_COLUMN_NAMES, state)
    return clean_sales(old.unionByName(latest_versions(updates).select(*FEED_COLUMN_NAMES, F.lit("after").alias("state"))))


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new work folder, for several reads of some of its columns."""
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def refreshed_table(spec: TableSpec, stored: DataFrame, merged: DataFrame, changed: DataFrame) -> tuple[DataFrame, int, int]:
    """A stored table in line with the updated feed, and the numbers of keys added and removed.

    Only keys that occur on a changed row can differ, so only those are
    rebuilt, from all their rows in the ``merged`` cleaned feed; every other
    stored row stays. A key without rows there leaves the table.
    """
    key = list(spec.key)
    keys = project_table(changed, spec).select(*key).dropna().distinct()
    # Reduced to a row per key before the join, so that fewer rows are shuffled.
    rebuilt = materialize(build_table(merged, spec).join(keys, key, "left_semi"))
    sides = stored.join(keys, key, "left_semi").select(*key, F.lit(-1).alias("side")).unionByName(
        rebuilt.select(*key, F.lit(1).alias("side"))
    )
    moved = sides.groupBy(*key).agg(F.sum("side").alias("side")).agg(
        F.count_if(F.col("side") > 0).alias("added"), F.count_if(F.col("side") < 0).alias("removed")
    ).first()
    kept = stored.join(keys, key, "left_anti")
    return kept.unionByName(rebuilt), moved["added"], moved["removed"]


def apply_updates_to_tables(spark: SparkSession, root: str, feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Bring the eight tables published under ``root`` in line with the updated feed.

    Returns table_name, added_keys, removed_keys and row_count. The rows before
    and after the updates are cleaned and staged once for all tables, and each
    table is written once. The tables change together at the end. Running
    it again with the same updates, also after a run that stopped halfway,
    leads to the same tables.
    """
    stored = published_tables(spark, root)
    sales = staged(sales_around_updates(feed, updates), "sales")
    merged, changed = sales.where("state != 'before'"), sales.where("state != 'kept'")
    refreshed = run_concurrently(lambda spec: refreshed_table(spec, stored[spec.name], merged, changed), TABLE_SPECS)
    tables = {spec.name: table for spec, (table, _, _) in zip(TABLE_SPECS, refreshed)}
    published = publish_tables(spark, root, stored | tables)
    counts = run_concurrently(lambda spec: published[spec.name].count(), TABLE_SPECS)
    return spark.createDataFrame(
        [(spec.name, added, removed, n) for spec, (_, added, removed), n in zip(TABLE_SPECS, refreshed, counts)],
        "table_name string, added_keys bigint, removed_keys bigint, row_count bigint",
    )


def upsert_reviews(spark: SparkSession, root: str, feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the review table published under ``root`` from update extracts, newest extract winning.

    A review's row is chosen over all its cleaned rows, which may span
    several orders, so reviews on changed rows are rebuilt from the updated
    feed. Other stored reviews stay as they are.
    """
    name = "order_reviews"
    stored = published_tables(spark, root)
    changed = staged(changed_sales(feed, updates).select(*TABLES_BY_NAME[name].source_columns), "changed")
    merged = clean_sales(merge_updates(feed, updates))
    table, _, _ = refreshed_table(TABLES_BY_NAME[name], stored[name], merged, changed)
    return publish_tables(spark, root, stored | {name: table})[name]


def refresh_monthly_sales(spark: SparkSession, monthly_path: str, feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Recompute only the months touched by update extracts and overwrite just those partitions.

    Touched months are the purchase months on the updated orders' rows before
    and after the update, and only orders with a row in them are resolved to
    lines again. A month left without lines is stored as a row of zeros,
    which :func:`read_monthly` leaves out, so its partition too is replaced
    in place.
    """
    months = materialize(changed_sales(feed, updates).select(month_start("order_date").alias("month")).distinct())
    merged = clean_sales(merge_updates(feed, updates))
    in_months = merged.select("order_id", month_start("order_date").alias("month")).join(months, "month", "left_semi")
    lines = sales_lines(merged.join(in_months.select("order_id").distinct(), "order_id", "left_semi"))
    fresh = months.join(monthly_sales_totals(lines), "month", "left").fillna(0)
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(monthly_path)
    return read_monthly(spark, monthly_path)


def monthly_sales_restatements(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Monthly sales as they stood at the end of each month in which extracts came.

    Every version of an order is resolved once and counts from the month that
    brought it until the month that brought the next. ``known_share`` compares
    the revenue with what is known now.
    """
    seen = dedupe_updates(updates).withColumn("as_of", month_start("extracted_at"))
    months = [r["as_of"] for r in seen.select("as_of").distinct().orderBy("as_of").collect()]  # calendar months
    schema = "month date, as_of_month date, orders bigint, lines bigint, revenue double, known_share double"
    if not months:
        return feed.sparkSession.createDataFrame([], schema)
    never = F.lit("9999-12-31").cast("date")
    per_month = seen.where(F.col("order_id").isNotNull()).groupBy("order_id", "as_of").agg(F.max("extracted_at").alias("extracted_at"))
    following = F.lead("as_of").over(Window.partitionBy("order_id").orderBy("as_of"))  # a row per month of the order
    versions = materialize(per_month.withColumn("_until", F.coalesce(following, never)))
    newer = seen.join(versions, ["order_id", "as_of", "extracted_at"]).withColumn("_from", F.col("as_of"))
    first = versions.groupBy("order_id").agg(F.min("as_of").alias("_until"))
    older = feed.join(first, "order_id", "left").withColumns({"_until": F.coalesce("_until", never), "_from": F.lit(months[0])})
    tagged = [
        part.withColumn("order_id", F.concat("order_id", F.lit(f"/{name}/"), F.col("_from").cast("string"))).select(
            *FEED_COLUMN_NAMES, "_from", "_until"
        )
        for name, part in (("feed", older.where("_until > _from")), ("update", newer))
    ]
    lines = sales_lines(clean_sales(tagged[0].unionByName(tagged[1])), extra_order=["_from", "_until"])
    totals = lines.groupBy(month_start("order_date").alias("month"), "_from", "_until").agg(
        F.count_distinct("order_id").alias("orders"), F.count("*").alias("lines"), F.sum("sales_price").alias("revenue")
    )
    valid = F.filter(
        F.array(*map(F.lit, months)), lambda m: (m >= F.col("_from")) & (m < F.col("_until")) & (m >= F.col("month"))
    )
    known = (
        totals.withColumn("as_of_month", F.explode(valid))
        .groupBy("month", "as_of_month")
        .agg(*[F.sum(c).alias(c) for c in ("orders", "lines", "revenue")])
    )
    now = F.max(F.when(F.col("as_of_month") == months[-1], F.col("revenue"))).over(Window.partitionBy("month"))
    return known.withColumn("known_share", F.try_divide("revenue", now))


def write_monthly(monthly: DataFrame, path: str) -> None:
    monthly.write.mode("overwrite").partitionBy("month").parquet(path)


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    """The stored monthly totals; the schema is given, since a table without months has no files."""
    schema = "orders bigint, lines bigint, revenue double, freight double, month date"
    totals = spark.read.schema(schema).parquet(path)
    return totals.where(F.col("lines") > 0).select("month", "orders", "lines", "revenue", "freight")


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables.
# ---------------------------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_feed"), read_table(spark, data_dir, "order_feed_updates")


def dedupe_updates_by_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_updates(read_table(spark, data_dir, "order_feed_updates"))


def merge_updates_into_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, updates = _inputs(spark, data_dir)
    return merge_updates(feed, updates)


def order_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_version_history(read_table(spark, data_dir, "order_feed_updates"))


def upsert_orders_from_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders table of the feed, then upsert it from the update extracts."""
    feed, updates = _inputs(spark, data_dir)
    root = new_work_dir(spark, "upsert_orders")
    publish_tables(spark, root, {"orders": build_table(clean_sales(feed), TABLES_BY_NAME["orders"])})
    return upsert_orders(spark, root, updates)


def upsert_reviews_from_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the review table of the feed, then upsert it from the update extracts."""
    feed, updates = _inputs(spark, data_dir)
    root = new_work_dir(spark, "upsert_reviews")
    publish_tables(spark, root, {"order_reviews": build_table(clean_sales(feed), TABLES_BY_NAME["order_reviews"])})
    return upsert_reviews(spark, root, feed, updates)


def apply_updates_to_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight tables of the feed, then apply the update extracts to all of them."""
    feed, updates = _inputs(spark, data_dir)
    root = new_work_dir(spark, "apply_updates")
    publish_tables(spark, root, normalized_tables(clean_sales(feed)))
    return apply_updates_to_tables(spark, root, feed, updates)


def monthly_sales_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_restatements(*_inputs(spark, data_dir))


def refresh_monthly_sales_after_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly totals from the feed, then refresh the months the extracts touch."""
    feed, updates = _inputs(spark, data_dir)
    work = new_work_dir(spark, "monthly_sales")
    write_monthly(monthly_sales_totals(sales_lines(clean_sales(feed))), f"{work}/monthly")
    return refresh_monthly_sales(spark, f"{work}/monthly", feed, updates)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_FEED_COLS = ", ".join(FEED_COLUMN_NAMES)

DEDUPE_UPDATES_BY_CHANGE_SQL = "SELECT DISTINCT * FROM order_feed_updates"

MERGE_UPDATES_INTO_FEED_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM order_feed_updates WHERE order_id IS NOT NULL),
latest AS (SELECT * FROM u WHERE extracted_at = (SELECT max(extracted_at) FROM u u2 WHERE u2.order_id = u.order_id))
SELECT {_FEED_COLS} FROM order_feed f WHERE f.order_id IS NULL OR f.order_id NOT IN (SELECT order_id FROM u)
UNION ALL
SELECT {_FEED_COLS} FROM latest
"""

ORDER_VERSION_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * FROM order_feed_updates WHERE order_id IS NOT NULL),
v AS (SELECT order_id, extracted_at, count(*) AS n, min(order_status) AS s FROM u GROUP BY 1, 2)
SELECT order_id, count(*) AS versions, min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       arg_max(n, extracted_at) AS latest_rows, arg_max(s, extracted_at) AS latest_status
FROM v GROUP BY order_id
"""


_MERGED = f"({MERGE_UPDATES_INTO_FEED_SQL}) merged"


def _over_merged(body: str) -> str:
    return f"WITH clean_sales AS ({clean_sales_sql(_MERGED)})\n{body}"


UPSERT_ORDERS_FROM_UPDATES_SQL = _over_merged(table_sql("orders"))
UPSERT_REVIEWS_FROM_UPDATES_SQL = _over_merged(table_sql("order_reviews"))
REFRESH_MONTHLY_SALES_AFTER_UPDATES_SQL = f"WITH lines AS ({sales_lines_sql(_MERGED)})\n{MONTHLY_SALES_BODY}"


def _key_moves_sql(spec: TableSpec) -> str:
    keys = ", ".join(spec.source_of(k) for k in spec.key)
    known = " AND ".join(f"{spec.source_of(k)} IS NOT NULL" for k in spec.key)
    old = f"SELECT DISTINCT {keys} FROM before WHERE {known}"
    new = f"SELECT DISTINCT {keys} FROM clean_sales WHERE {known}"
    return (
        f"SELECT '{spec.name}' AS table_name, (SELECT count(*) FROM ({new} EXCEPT {old})) AS added_keys, "
        f"(SELECT count(*) FROM ({old} EXCEPT {new})) AS removed_keys, (SELECT count(*) FROM ({new})) AS row_count"
    )


APPLY_UPDATES_TO_TABLES_SQL = f"WITH before AS ({CLEAN_SALES_SQL}), clean_sales AS ({clean_sales_sql(_MERGED)})\n" + (
    "\nUNION ALL\n".join(_key_moves_sql(spec) for spec in TABLE_SPECS)
)

_AS_OF_FEED = f"""(
WITH u AS (SELECT DISTINCT * FROM order_feed_updates),
m AS (SELECT DISTINCT CAST(date_trunc('month', extracted_at) AS DATE) AS as_of FROM u),
v AS (SELECT m.as_of, u.order_id, max(u.extracted_at) AS extracted_at FROM m JOIN u ON u.extracted_at < m.as_of + INTERVAL 1 MONTH
      WHERE u.order_id IS NOT NULL GROUP BY 1, 2)
SELECT m.as_of, {_FEED_COLS} FROM m, order_feed f WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.as_of = m.as_of AND v.order_id = f.order_id)
UNION ALL SELECT v.as_of, {", ".join(f"u.{c}" for c in FEED_COLUMN_NAMES)} FROM u JOIN v USING (order_id, extracted_at)
) merged"""

MONTHLY_SALES_RESTATEMENTS_SQL = f"""
WITH c AS ({clean_sales_sql(_AS_OF_FEED, ["as_of"])}),
o AS (SELECT as_of, order_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS month FROM c GROUP BY 1, 2),
l AS (SELECT as_of, order_id, order_item_id, min(sales_price) AS price FROM c WHERE order_item_id IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT month, as_of AS as_of_month, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(price) AS revenue
      FROM l JOIN o USING (as_of, order_id) WHERE month <= as_of GROUP BY 1, 2),
n AS (SELECT month, revenue AS now FROM t
      WHERE as_of_month = (SELECT date_trunc('month', max(extracted_at)) FROM order_feed_updates))
SELECT t.*, revenue / nullif(now, 0) AS known_share FROM t LEFT JOIN n USING (month)
"""
