"""The batch ETL: clean the wide sales feed and split it into eight keyed tables.

``clean_sales`` is narrow (one stage, no shuffle). Each table is one
partially aggregated shuffle. ``run_etl`` reads the source once: the audit
counts are observed on the same pass that stages the cleaned rows, and the
eight tables are built from that staged copy, so nothing re-reads the raw
feed and no plan runs twice.
"""

from __future__ import annotations

import logging
import re
from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carrinho.functions.parse import strict_double, strict_timestamp, strip_whitespace
from carrinho.layout import (
    CLEANED_COLUMN_NAMES,
    CLEANING_RENAMES,
    FEED_COLUMN_NAMES,
    FEED_SCHEMA,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    TABLE_SPECS,
    TABLES_BY_NAME,
    TIMESTAMP_COLUMNS,
    VALID_STATUSES,
)
from carrinho.operators.cleaning import (
    audit_columns,
    audit_counts,
    cast_numeric,
    drop_missing,
    filter_valid_status,
    parse_timestamps,
    rename_columns,
)
from carrinho.operators.dedupe import pick_row_per_key
from carrinho.operators.normalize import (
    build_table,
    key_conflicts,
    normalize_tables,
    project_table,
    require_columns,
    table_checksums,
    table_row_counts,
)
from carrinho.session import new_work_dir
from carrinho.sources.files import (
    object_store_uri,
    read_table,
    run_concurrently,
    scan_csv_with_schema,
    scan_files,
    sink_files,
    sink_parquet_tables,
)
from carrinho.sources.versions import publish_tables, published_tables

log = logging.getLogger(__name__)

FEED = "order_feed"
AUDIT_METRICS = ["input_rows", "missing_required_rows", "invalid_status_rows", "output_rows"]


def parse_feed(feed: DataFrame) -> DataFrame:
    """Rename and type the feed's columns without dropping any row."""
    df = rename_columns(feed, CLEANING_RENAMES)
    df = parse_timestamps(df, TIMESTAMP_COLUMNS)
    return cast_numeric(df, NUMERIC_COLUMNS)


def clean_sales(feed: DataFrame) -> DataFrame:
    """Cleaned feed: renamed, typed, complete rows of delivered or shipped orders.

    Other columns pass unchanged, repeated rows stay repeated, and zero or
    negative prices stay (there is no range rule).
    """
    df = drop_missing(parse_feed(feed), REQUIRED_COLUMNS)
    return filter_valid_status(df, "status", VALID_STATUSES)


def cleaning_audit(feed: DataFrame) -> DataFrame:
    """One row: input_rows, missing_required_rows, invalid_status_rows, output_rows."""
    return audit_counts(parse_feed(feed), REQUIRED_COLUMNS, "status", VALID_STATUSES)


def feed_reject_reason() -> Column:
    """Why cleaning drops a raw feed row, or NULL for rows it keeps.

    'missing_required' when order_id, customer_id, the parsed purchase time
    or the parsed price is missing, else 'invalid_status'.
    """
    order_date = strict_timestamp("order_purchase_timestamp")
    price = strict_double("price")
    missing = F.col("order_id").isNull() | F.col("customer_id").isNull() | order_date.isNull() | price.isNull()
    valid = F.coalesce(F.col("order_status").isin(VALID_STATUSES), F.lit(False))
    return F.when(missing, F.lit("missing_required")).when(~valid, F.lit("invalid_status"))


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Raw feed rows that cleaning drops, unchanged, plus ``reject_reason``."""
    return feed.withColumn("reject_reason", feed_reject_reason()).where(F.col("reject_reason").isNotNull())


def repair_formatting(feed: DataFrame) -> DataFrame:
    """Raw feed rows with their formatting slips undone; no value is guessed.

    Status loses case and outer white space. Times lose outer white space and
    a 'T' between date and time. Amounts with a decimal comma and one or two
    decimals get a point.
    """
    fixed = {"order_status": F.lower(strip_whitespace("order_status"))}
    for c in ("order_purchase_timestamp", "shipping_limit_date"):
        fixed[c] = F.regexp_replace(strip_whitespace(c), r"^([0-9-]+)T([0-9:]+)\z", "$1 $2")
    for c in ("price", "freight_value"):
        comma = strip_whitespace(c).rlike(r"^[+-]?[0-9]+,[0-9]{1,2}\z")
        fixed[c] = F.when(comma, F.translate(strip_whitespace(c), ",", ".")).otherwise(F.col(c))
    return feed.withColumns(fixed)


def repair_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Take the rows out of the quarantine published under ``root`` that pass cleaning once repaired.

    The others stay in the table ``quarantine`` as they were delivered, with
    the reason that now holds. The table ``recovered`` changes with it, so a
    run that stops halfway loses no row. Returns ``recovered``: the cleaned
    rows of this run and of earlier ones.
    """
    stored = published_tables(spark, root)
    raw = stored["quarantine"].drop("reject_reason")
    tried = repair_formatting(raw.withColumn("_raw", F.struct(*raw.columns))).withColumn(
        "reject_reason", feed_reject_reason()
    )
    left = tried.where(F.col("reject_reason").isNotNull()).select("_raw.*", "reject_reason")
    recovered = clean_sales(tried.where(F.col("reject_reason").isNull()).select(*raw.columns))
    if "recovered" in stored:
        recovered = stored["recovered"].unionByName(recovered)
    return publish_tables(spark, root, stored | {"quarantine": left, "recovered": recovered})["recovered"]


def feed_column_check(feed: DataFrame) -> DataFrame:
    """(column_name, present) for each of the 40 columns the job needs, in layout order."""
    have = set(feed.columns)
    rows = [(c, c in have) for c in FEED_COLUMN_NAMES]
    return feed.sparkSession.createDataFrame(rows, "column_name string, present boolean")


def validate_feed_columns(feed: DataFrame) -> DataFrame:
    """Report the needed columns; fail when any is absent (extra columns are allowed).

    The report is logged (one line per column) before the failure, so the
    run's log shows every missing name at once.
    """
    report = feed_column_check(feed)
    absent = [c for c in FEED_COLUMN_NAMES if c not in set(feed.columns)]
    if absent:
        for c in FEED_COLUMN_NAMES:
            log.error("feed column %s: %s", c, "present" if c not in absent else "MISSING")
        raise ValueError(f"feed lacks required columns: {absent}")
    return report


def normalized_tables(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The eight keyed tables of the cleaned feed, by table name."""
    return normalize_tables(cleaned, TABLE_SPECS)


def table(cleaned: DataFrame, name: str) -> DataFrame:
    """One keyed table of the cleaned feed."""
    return build_table(cleaned, TABLES_BY_NAME[name])


def written_counts(spark: SparkSession, paths: dict[str, str]) -> list[tuple[str, int]]:
    # Parquet counts come from footers, so this does not recompute the tables.
    names = list(paths)
    counts = run_concurrently(lambda n: spark.read.parquet(paths[n]).count(), names)
    return list(zip(names, counts))


def stage_cleaned_feed(feed: DataFrame, path: str, observe_audit: bool = False) -> tuple[DataFrame, dict | None]:
    """Write the cleaned feed to ``path`` (overwriting) and return it read back.

    With ``observe_audit`` the audit counts are collected on the same pass
    through an observation placed before the filters.
    """
    spark = feed.sparkSession
    parsed = parse_feed(feed)
    obs = None
    if observe_audit:
        obs = Observation("cleaning_audit")
        parsed = parsed.observe(obs, *audit_columns(parsed, REQUIRED_COLUMNS, "status", VALID_STATUSES))
    cleaned = filter_valid_status(drop_missing(parsed, REQUIRED_COLUMNS), "status", VALID_STATUSES)
    cleaned.write.mode("overwrite").parquet(path)
    audit = dict(obs.get) if obs is not None else None
    return spark.read.parquet(path), audit


def ingest_and_normalize(feed: DataFrame, output_root: str, staging_path: str) -> tuple[DataFrame, dict]:
    """Clean once, write the eight tables under ``output_root`` and report their row counts.

    Returns (table_name, row_count) rows and the cleaning audit counts.
    """
    require_columns(parse_feed(feed), TABLE_SPECS)
    spark = feed.sparkSession
    cleaned, audit = stage_cleaned_feed(feed, staging_path, observe_audit=True)
    paths = sink_parquet_tables(normalized_tables(cleaned), output_root)
    counts = spark.createDataFrame(written_counts(spark, paths), "table_name string, row_count bigint")
    return counts, audit


def _overlaps(a: str, b: str) -> bool:
    a, b = (re.sub("^file:/+", "/", object_store_uri(path)).rstrip("/") + "/" for path in (a, b))
    return a.startswith(b) or b.startswith(a)


def run_etl(
    spark: SparkSession,
    source_path: str,
    output_root: str,
    staging_path: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """The whole batch job: read with the feed's schema, check, clean once, write, report.

    Returns (metric, row_count): the four audit counts, then one row per
    written table. Fails before writing anything when a column is missing,
    or when two of the source, output and staging folders overlap (overwriting
    one would destroy the other mid-read).
    """
    for a, b in combinations((source_path, output_root, staging_path), 2):
        if _overlaps(a, b):
            raise ValueError(f"the folders {a!r} and {b!r} overlap")
    if file_format == "csv":
        feed = scan_csv_with_schema(spark, source_path, FEED_SCHEMA, **options)
    else:
        raw = scan_files(spark, source_path, file_format, **options)
        validate_feed_columns(raw)
        feed = raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])
    validate_feed_columns(feed)
    counts, audit = ingest_and_normalize(feed, output_root, staging_path)
    audit_rows = spark.createDataFrame([(m, int(audit[m])) for m in AUDIT_METRICS], "metric string, row_count bigint")
    return audit_rows.unionByName(counts.withColumnRenamed("table_name", "metric"))


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables: (spark, data folder) -> DataFrame.
# ---------------------------------------------------------------------------


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(_feed(spark, data_dir))


def count_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw feed, repeats included."""
    return _feed(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))


def preview_rows_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A handful of unchanged raw feed rows."""
    return _feed(spark, data_dir).limit(n)


def preview_cleaned_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A handful of cleaned rows' order date, price and status."""
    return _cleaned(spark, data_dir).select("order_date", "sales_price", "status").limit(n)


def clean_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir)


def cleaning_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_audit(_feed(spark, data_dir))


def validate_feed_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_feed_columns(_feed(spark, data_dir))


def quarantine_rejected_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected feed rows with their reason to a quarantine folder; return them read back."""
    path = new_work_dir(spark, "quarantine")
    rejected_rows(_feed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repair_rejected_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed's rejected rows, then recover those rejected only for their formatting."""
    root = new_work_dir(spark, "repair")
    publish_tables(spark, root, {"quarantine": rejected_rows(_feed(spark, data_dir))})
    return repair_quarantine(spark, root)


def dim_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(_cleaned(spark, data_dir), "customers")


def dim_geolocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(_cleaned(spark, data_dir), "geolocation")


def dim_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(_cleaned(spark, data_dir), "sellers")


def dim_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(_cleaned(spark, data_dir), "products")


def dim_order_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(_cleaned(spark, data_dir), "order_reviews")


def dim_order_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(_cleaned(spark, data_dir), "order_payments")


def fact_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(_cleaned(spark, data_dir), "orders")


def fact_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(_cleaned(spark, data_dir), "order_items")


def key_conflict_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: distinct keys and keys whose cleaned rows disagree."""
    return key_conflicts(_cleaned(spark, data_dir), TABLE_SPECS)


def ingest_and_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, write the eight tables under a fresh folder, return their row counts."""
    work = new_work_dir(spark, "ingest")
    counts, _ = ingest_and_normalize(_feed(spark, data_dir), f"{work}/tables", f"{work}/cleaned")
    return counts


def run_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job over the folder's feed, writing under a fresh folder."""
    work = new_work_dir(spark, "etl")
    return run_etl(spark, f"{data_dir.rstrip('/')}/{FEED}.parquet", f"{work}/tables", f"{work}/cleaned")


def store_cleaned_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the cleaned feed as one Parquet folder (overwriting) and return it read back."""
    path = new_work_dir(spark, "cleaned_feed")
    cleaned, _ = stage_cleaned_feed(_feed(spark, data_dir), path)
    return cleaned


def sink_parquet_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight tables twice over one root; report the row counts read back."""
    work = new_work_dir(spark, "sink_tables")
    root = f"{work}/tables"
    cleaned, _ = stage_cleaned_feed(_feed(spark, data_dir), f"{work}/cleaned")
    tables = normalized_tables(cleaned)
    sink_parquet_tables(tables, root)
    paths = sink_parquet_tables(tables, root)
    return spark.createDataFrame(written_counts(spark, paths), "table_name string, row_count bigint")


def sink_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned feed twice as Parquet into a new folder and read it back."""
    path = new_work_dir(spark, "sink_files")
    cleaned = _cleaned(spark, data_dir)
    sink_files(cleaned, path, "parquet", "append")
    sink_files(cleaned, path, "parquet", "append")
    return spark.read.parquet(path)


def rename_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with the three cleaning renames applied, nothing else changed."""
    return rename_columns(_feed(spark, data_dir), CLEANING_RENAMES)


def parse_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed feed with purchase time and shipping limit parsed strictly (bad text -> NULL)."""
    return parse_timestamps(rename_columns(_feed(spark, data_dir), CLEANING_RENAMES), TIMESTAMP_COLUMNS)


def cast_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed feed with price and freight parsed into doubles (bad text -> NULL)."""
    return cast_numeric(rename_columns(_feed(spark, data_dir), CLEANING_RENAMES), NUMERIC_COLUMNS)


def project_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned feed projected on the order-line layout's columns, in layout order."""
    return project_table(_cleaned(spark, data_dir), TABLES_BY_NAME["order_items"])


def drop_missing_required_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed rows that have every required value (no status rule yet)."""
    return drop_missing(parse_feed(_feed(spark, data_dir)), REQUIRED_COLUMNS)


def filter_valid_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed rows whose status is exactly delivered or shipped (no completeness rule)."""
    return filter_valid_status(parse_feed(_feed(spark, data_dir)), "status", VALID_STATUSES)


def drop_null_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line projection of the cleaned feed without rows missing part of the key (repeats kept)."""
    spec = TABLES_BY_NAME["order_items"]
    return drop_missing(project_table(_cleaned(spark, data_dir), spec), list(spec.key))


def dedupe_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole cleaned row per (order_id, order_item_id): the row whose other columns sort first."""
    cleaned = _cleaned(spark, data_dir)
    key = ["order_id", "order_item_id"]
    return pick_row_per_key(cleaned, key, [c for c in cleaned.columns if c not in key]).select(*cleaned.columns)


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, row_count) of the eight tables, computed without writing them."""
    return table_row_counts(normalized_tables(_cleaned(spark, data_dir)))


def normalize_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned feed into the eight tables and report each table's rows and checksum."""
    return table_checksums(normalize_tables(_cleaned(spark, data_dir), TABLE_SPECS))


def scan_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's Parquet file read through the generic reader."""
    return scan_files(spark, f"{data_dir.rstrip('/')}/{FEED}.parquet")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the queries above return, over
# views named like the tables. Tests compare the Spark jobs with these.
# ---------------------------------------------------------------------------

_TS_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]"
_NUM_REGEX = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def timestamp_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_TS_REGEX}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"


def double_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '{_NUM_REGEX}') THEN TRY_CAST({t} AS DOUBLE) END"


def parsed_column_sql(feed_name: str) -> str:
    name = CLEANING_RENAMES.get(feed_name, feed_name)
    if name in TIMESTAMP_COLUMNS:
        return f"{timestamp_sql(feed_name)} AS {name}"
    if name in NUMERIC_COLUMNS:
        return f"{double_sql(feed_name)} AS {name}"
    return feed_name if name == feed_name else f"{feed_name} AS {name}"


def parsed_feed_sql(source: str = "order_feed", leading: list[str] = ()) -> str:
    """The feed renamed and typed, every row kept; ``leading`` columns pass through first."""
    cols = list(leading) + [parsed_column_sql(c) for c in FEED_COLUMN_NAMES]
    return "SELECT " + ",\n  ".join(cols) + f"\nFROM {source}"


def clean_sales_sql(source: str = "order_feed", leading: list[str] = ()) -> str:
    """clean_sales over ``source``: complete rows of delivered or shipped orders."""
    return f"""
SELECT * FROM ({parsed_feed_sql(source, leading)}) p
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
  AND sales_price IS NOT NULL AND NOT isnan(sales_price)
  AND status IN ('delivered', 'shipped')
"""


PARSED_FEED_SQL = parsed_feed_sql()
CLEAN_SALES_SQL = clean_sales_sql()

COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM order_feed"

CLEANING_AUDIT_SQL = f"""
WITH p AS ({PARSED_FEED_SQL}),
f AS (
  SELECT (order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR sales_price IS NULL
          OR isnan(sales_price)) AS missing,
         coalesce(status IN ('delivered', 'shipped'), false) AS valid
  FROM p)
SELECT count(*) AS input_rows,
       count(*) FILTER (WHERE missing) AS missing_required_rows,
       count(*) FILTER (WHERE NOT missing AND NOT valid) AS invalid_status_rows,
       count(*) FILTER (WHERE NOT missing AND valid) AS output_rows
FROM f
"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT f.*,
    CASE WHEN order_id IS NULL OR customer_id IS NULL
              OR ({timestamp_sql('order_purchase_timestamp')}) IS NULL
              OR ({double_sql('price')}) IS NULL THEN 'missing_required'
         WHEN NOT coalesce(order_status IN ('delivered', 'shipped'), false) THEN 'invalid_status'
    END AS reject_reason
  FROM order_feed f) q
WHERE reject_reason IS NOT NULL
"""

_REPAIRED = {"order_status": "lower(trim(order_status))"}
for _c in ("order_purchase_timestamp", "shipping_limit_date"):
    _REPAIRED[_c] = f"regexp_replace(trim({_c}), '^([0-9-]+)T([0-9:]+)$', '\\1 \\2')"
for _c in ("price", "freight_value"):
    _REPAIRED[_c] = (
        f"CASE WHEN regexp_full_match(trim({_c}), '[+-]?[0-9]+,[0-9]{{1,2}}') THEN replace(trim({_c}), ',', '.') ELSE {_c} END"
    )

REPAIR_REJECTED_ROWS_SQL = clean_sales_sql(
    "(SELECT "
    + ", ".join(f"{_REPAIRED[c]} AS {c}" if c in _REPAIRED else c for c in FEED_COLUMN_NAMES)
    + f" FROM ({QUARANTINE_REJECTED_ROWS_SQL}) quarantined) repaired"
)


def table_sql(name: str, source: str = "clean_sales") -> str:
    """One row per non-null key; the survivor is the row whose other columns sort first, NULLs last."""
    spec = TABLES_BY_NAME[name]
    cols = ", ".join(f"{spec.source_of(c)} AS {c}" for c in spec.columns)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in spec.key)
    if not spec.value_columns:
        return f"SELECT DISTINCT {cols} FROM {source} WHERE {not_null}"
    order = ", ".join(f"{c} ASC NULLS LAST" for c in spec.value_columns)
    keys = ", ".join(spec.key)
    out = ", ".join(spec.columns)
    return (
        f"SELECT {out} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn "
        f"FROM (SELECT {cols} FROM {source} WHERE {not_null}) t) r WHERE rn = 1"
    )


def _with_clean(body: str) -> str:
    return f"WITH clean_sales AS ({CLEAN_SALES_SQL})\n{body}"


DIM_CUSTOMERS_SQL = _with_clean(table_sql("customers"))
DIM_GEOLOCATION_SQL = _with_clean(table_sql("geolocation"))
DIM_SELLERS_SQL = _with_clean(table_sql("sellers"))
DIM_PRODUCTS_SQL = _with_clean(table_sql("products"))
DIM_ORDER_REVIEWS_SQL = _with_clean(table_sql("order_reviews"))
DIM_ORDER_PAYMENTS_SQL = _with_clean(table_sql("order_payments"))
FACT_ORDERS_SQL = _with_clean(table_sql("orders"))
FACT_ORDER_ITEMS_SQL = _with_clean(table_sql("order_items"))

# Row counts of the eight tables: distinct non-null keys per table.
TABLE_ROW_COUNTS_SQL = _with_clean(
    "\nUNION ALL\n".join(
        f"SELECT '{s.name}' AS table_name, count(*) AS row_count FROM "
        f"(SELECT DISTINCT {', '.join(s.source_of(k) for k in s.key)} FROM clean_sales "
        f"WHERE {' AND '.join(s.source_of(k) + ' IS NOT NULL' for k in s.key)}) k"
        for s in TABLE_SPECS
    )
)

RUN_ETL_SQL = (
    f"WITH a AS ({CLEANING_AUDIT_SQL}), t AS ({TABLE_ROW_COUNTS_SQL})\n"
    + "\nUNION ALL\n".join(f"SELECT '{m}' AS metric, {m} AS row_count FROM a" for m in AUDIT_METRICS)
    + "\nUNION ALL\nSELECT table_name AS metric, row_count FROM t"
)


def _sql_key_conflicts(spec) -> str:
    keys = ", ".join(spec.source_of(k) for k in spec.key)
    not_null = " AND ".join(f"{spec.source_of(k)} IS NOT NULL" for k in spec.key)
    if not spec.value_columns:
        return (
            f"SELECT '{spec.name}' AS table_name, count(*) AS keys, 0::BIGINT AS conflicting_keys "
            f"FROM (SELECT DISTINCT {keys} FROM clean_sales WHERE {not_null}) k"
        )
    vals = ", ".join(spec.source_of(c) for c in spec.value_columns)
    return (
        f"SELECT '{spec.name}' AS table_name, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS conflicting_keys "
        f"FROM (SELECT {keys}, count(*) AS n FROM (SELECT DISTINCT {keys}, {vals} FROM clean_sales "
        f"WHERE {not_null}) d GROUP BY {keys}) k"
    )


KEY_CONFLICT_COUNTS_SQL = _with_clean("\nUNION ALL\n".join(_sql_key_conflicts(s) for s in TABLE_SPECS))

VALIDATE_FEED_COLUMNS_SQL = (
    "SELECT column_name, true AS present FROM (VALUES "
    + ", ".join(f"('{c}')" for c in FEED_COLUMN_NAMES)
    + ") v(column_name)"
)

# Operator-level steps of the cleaning and normalization.
RENAME_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{c} AS {CLEANING_RENAMES[c]}" if c in CLEANING_RENAMES else c for c in FEED_COLUMN_NAMES
) + " FROM order_feed"

PARSE_TIMESTAMPS_SQL = "SELECT " + ", ".join(
    f"{timestamp_sql(c)} AS {CLEANING_RENAMES.get(c, c)}"
    if CLEANING_RENAMES.get(c, c) in TIMESTAMP_COLUMNS
    else (f"{c} AS {CLEANING_RENAMES[c]}" if c in CLEANING_RENAMES else c)
    for c in FEED_COLUMN_NAMES
) + " FROM order_feed"

CAST_NUMERIC_SQL = "SELECT " + ", ".join(
    f"{double_sql(c)} AS {CLEANING_RENAMES.get(c, c)}"
    if CLEANING_RENAMES.get(c, c) in NUMERIC_COLUMNS
    else (f"{c} AS {CLEANING_RENAMES[c]}" if c in CLEANING_RENAMES else c)
    for c in FEED_COLUMN_NAMES
) + " FROM order_feed"

PROJECT_COLUMNS_SQL = _with_clean(
    "SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, sales_price AS price, freight_value "
    "FROM clean_sales"
)

DROP_MISSING_REQUIRED_SQL = f"""
SELECT * FROM ({PARSED_FEED_SQL}) p
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
  AND sales_price IS NOT NULL AND NOT isnan(sales_price)
"""

FILTER_VALID_STATUS_SQL = f"SELECT * FROM ({PARSED_FEED_SQL}) p WHERE status IN ('delivered', 'shipped')"

DROP_NULL_KEYS_SQL = _with_clean(
    "SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, sales_price AS price, freight_value "
    "FROM clean_sales WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL"
)

_DEDUPE_REST = [c for c in CLEANED_COLUMN_NAMES if c not in ("order_id", "order_item_id")]
DEDUPE_BY_KEY_SQL = _with_clean(
    f"SELECT {', '.join(CLEANED_COLUMN_NAMES)} FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id "
    f"ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in _DEDUPE_REST)}) AS rn FROM clean_sales "
    "WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) r WHERE rn = 1"
)

_AMOUNTS = ("price", "freight_value", "payment_value")


def _checksum_sql(name: str) -> str:
    cells = [f"round({c} * 100)::BIGINT" if c in _AMOUNTS else c for c in TABLES_BY_NAME[name].columns]
    row = ", ".join(f"coalesce({c}::VARCHAR, '~')" for c in cells)
    return (
        f"SELECT '{name}' AS table_name, count(*) AS row_count, "
        f"hex(coalesce(bit_xor(('0x' || substr(md5(concat_ws('|', {row})), 1, 15))::BIGINT), 0)) AS checksum "
        f"FROM ({table_sql(name)}) t"
    )


NORMALIZE_TABLES_SQL = _with_clean("\nUNION ALL\n".join(_checksum_sql(spec.name) for spec in TABLE_SPECS))
