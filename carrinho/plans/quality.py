"""Feed and table quality reports: profiles, repeats, referential checks, spelling variants."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrinho.functions.text import fold_name
from carrinho.layout import FEED_COLUMN_NAMES, FEED_COLUMNS, TABLE_SPECS, TableSpec
from carrinho.operators.normalize import normalize_tables
from carrinho.plans.etl import CLEAN_SALES_SQL, clean_sales, table_sql
from carrinho.session import new_work_dir
from carrinho.sources.files import read_table

# Foreign keys of the eight tables: (check name, child, column, parent, parent key).
REFERENCE_CHECKS = [
    ("order_items.order_id->orders", "order_items", "order_id", "orders", "order_id"),
    ("order_payments.order_id->orders", "order_payments", "order_id", "orders", "order_id"),
    ("order_reviews.order_id->orders", "order_reviews", "order_id", "orders", "order_id"),
    ("order_items.product_id->products", "order_items", "product_id", "products", "product_id"),
    ("order_items.seller_id->sellers", "order_items", "seller_id", "sellers", "seller_id"),
    (
        "customers.customer_zip_code_prefix->geolocation",
        "customers",
        "customer_zip_code_prefix",
        "geolocation",
        "customer_zip_code_prefix",
    ),
]


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, columns: list[str] | None = None, exact: bool = True) -> DataFrame:
    """Per column: rows, NULL cells, blank text cells, distinct non-null values.

    Exact: one scan; cells are unpivoted to (column, value-as-text), counted
    per distinct value map-side, then summed per column - the shuffle carries
    every distinct cell. With ``exact=False`` distinct values are HyperLogLog
    sketch estimates (about 1.6% error) from a single wide aggregate, so only
    one compact sketch per column and task is shuffled.
    """
    columns = columns or df.columns
    types = dict(df.dtypes)
    if not exact:
        return _approx_profile(df, columns, types)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("v"),
                    F.lit(types[c] == "string").alias("text"),
                )
                for c in columns
            ]
        )
    ).alias("cell")
    per_value = df.select(cells).select("cell.*").groupBy("column_name", "v", "text").agg(F.count(F.lit(1)).alias("n"))
    # A count of zero per column, so that columns show up for a feed without rows too.
    none = df.sparkSession.createDataFrame([(c, None, False, 0) for c in columns], per_value.schema)
    per_value = per_value.unionByName(none)
    blank = F.col("text") & F.col("v").isNotNull() & F.col("v").rlike(r"^\s*$")
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("v").alias("distinct_values"),
    )
    return profile.select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("blanks").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
    )


def _approx_profile(df: DataFrame, columns: list[str], types: dict) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        blank = F.col(c).rlike(r"^\s*$") if types[c] == "string" else F.lit(False)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.count_if(F.coalesce(blank, F.lit(False))).alias(f"b{i}"),
            F.hll_sketch_agg(F.col(c).cast("string"), 12).alias(f"d{i}"),
        ]
    wide = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("nulls"),
                    F.col(f"b{i}").alias("blanks"),
                    F.hll_sketch_estimate(F.col(f"d{i}")).alias("distinct_values"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select("rows", per_column.alias("p")).select(
        F.col("p.column_name").alias("column_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("p.nulls").cast("bigint").alias("nulls"),
        F.col("p.blanks").cast("bigint").alias("blanks"),
        F.col("p.distinct_values").cast("bigint").alias("distinct_values"),
    )


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULL equals NULL) and repeated rows."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                "distinct_rows",
                (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
            )
        )
    return _union_all(parts)


def reference_specs() -> list[TableSpec]:
    """The tables of the referential checks, cut down to their keys and references.

    References come first among a table's values, so the row chosen per key
    carries the same ones as in the whole table.
    """
    needed = {(child, column) for _, child, column, _, _ in REFERENCE_CHECKS}
    tables = {child for child, _ in needed} | {parent for _, _, _, parent, _ in REFERENCE_CHECKS}
    return [
        replace(spec, columns=tuple(c for c in spec.columns if c in spec.key or (spec.name, c) in needed))
        for spec in TABLE_SPECS
        if spec.name in tables
    ]


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per foreign key: child rows, NULL references, and non-null values with no parent row."""
    parts = []
    for check, child, col, parent, key in REFERENCE_CHECKS:
        keys = tables[parent].select(F.col(key).alias(col)).distinct().withColumn("_hit", F.lit(True))
        joined = tables[child].select(col).join(keys, col, "left")
        parts.append(
            joined.agg(
                F.count(F.lit(1)).alias("checked_rows"),
                F.count_if(F.col(col).isNull()).alias("null_refs"),
                F.count_if(F.col(col).isNotNull() & F.col("_hit").isNull()).alias("orphan_rows"),
            ).select(F.lit(check).alias("check_name"), "checked_rows", "null_refs", "orphan_rows")
        )
    return _union_all(parts)


def category_translation_gaps(cleaned: DataFrame, translation: DataFrame) -> DataFrame:
    """Sold category names (trimmed, case-sensitive) with no row in the translation table."""
    names = (
        cleaned.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = translation.select(F.trim("product_category_name").alias("_t")).distinct()
    return (
        names.withColumn("_t", F.trim("product_category_name"))
        .join(known, "_t", "left_anti")
        .select("product_category_name", "rows")
    )


def city_name_variants(cleaned: DataFrame) -> DataFrame:
    """City names spelled several ways within a state, with the most used spelling.

    Spellings are counted first, so the Unicode folding runs once per
    distinct spelling rather than once per row.
    """
    spellings = (
        cleaned.where(F.col("customer_city").isNotNull())
        .groupBy("customer_city", "customer_state")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("normalized_city", fold_name(F.col("customer_city")))
    )
    return (
        spellings.groupBy("normalized_city", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("_n").alias("rows"),
            F.min(F.struct((-F.col("_n")).alias("k"), F.col("customer_city").alias("c"))).alias("_best"),
        )
        .where(F.col("variants") >= 2)
        .select("normalized_city", "customer_state", "variants", "rows", F.col("_best.c").alias("canonical"))
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables.
# ---------------------------------------------------------------------------


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(read_table(spark, data_dir, "order_feed"))


def feed_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(read_table(spark, data_dir, "order_feed"), FEED_COLUMN_NAMES)


def duplicate_row_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["order_feed", "order_feed_updates", "zip_geolocation"]
    return duplicate_rows({n: read_table(spark, data_dir, n) for n in names})


def orphan_keys_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed's key columns once, then build and check the tables from them."""
    path = new_work_dir(spark, "keys")
    specs = reference_specs()
    columns = sorted({c for spec in specs for c in spec.source_columns})
    _cleaned(spark, data_dir).select(*columns).write.parquet(path)
    return orphan_keys(normalize_tables(spark.read.parquet(path), specs))


def category_translation_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_translation_gaps(_cleaned(spark, data_dir), read_table(spark, data_dir, "category_translation"))


def city_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_name_variants(_cleaned(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------


def _sql_profile_column(c: str, text: bool) -> str:
    blank = f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if text else "0"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"{blank} AS blanks, count(DISTINCT {c}) AS distinct_values FROM order_feed"
    )


FEED_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _sql_profile_column(n, isinstance(t, T.StringType)) for n, t in FEED_COLUMNS
)

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS repeated_rows"
    for t in ["order_feed", "order_feed_updates", "zip_geolocation"]
)

ORPHAN_KEYS_REPORT_SQL = (
    f"WITH clean_sales AS ({CLEAN_SALES_SQL}),\n"
    + ",\n".join(
        f"{n} AS ({table_sql(n)})"
        for n in ["customers", "geolocation", "sellers", "products", "order_reviews", "order_payments", "orders", "order_items"]
    )
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{check}' AS check_name, count(*) AS checked_rows, count(*) FILTER (WHERE c.{col} IS NULL) AS null_refs, "
        f"count(*) FILTER (WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})) "
        f"AS orphan_rows FROM {child} c"
        for check, child, col, parent, key in REFERENCE_CHECKS
    )
)

CATEGORY_TRANSLATION_GAPS_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL})
SELECT product_category_name, count(*) AS rows FROM clean_sales
WHERE product_category_name IS NOT NULL
  AND trim(product_category_name) NOT IN (SELECT trim(product_category_name) FROM category_translation)
GROUP BY product_category_name
"""

CITY_NAME_VARIANTS_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}),
s AS (SELECT customer_city, customer_state, count(*) AS n,
             trim(regexp_replace(lower(strip_accents(customer_city)), '\\s+', ' ', 'g')) AS normalized_city
      FROM clean_sales WHERE customer_city IS NOT NULL GROUP BY 1, 2)
SELECT normalized_city, customer_state, count(*) AS variants, sum(n) AS rows,
       arg_min(customer_city, (-n, customer_city)) AS canonical
FROM s GROUP BY 1, 2 HAVING count(*) >= 2
"""
