"""Standard addresses of customers and sellers, and the cleaned copies of the eight tables.

A city's name is settled once per state: every spelling that differs only in
case, spacing, Unicode form or accents takes the name used most. The lookup
that holds those names has one row per city, whatever the size of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrinho.functions.parse import strip_whitespace, zip_key
from carrinho.functions.text import fold_name, nfc, squeeze_whitespace
from carrinho.layout import TABLE_SPECS
from carrinho.operators.dedupe import pick_row_per_key
from carrinho.plans.etl import CLEAN_SALES_SQL, normalized_tables, stage_cleaned_feed, written_counts
from carrinho.plans.geo import zip_key_sql
from carrinho.session import new_work_dir
from carrinho.sources.files import read_table, sink_parquet_tables

# Parties of the feed, each with its id, zip prefix, city and state columns.
PARTIES = {
    "customer": ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    "seller": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
}


def _state(c: str) -> Column:
    return F.upper(strip_whitespace(c))


def city_names(cleaned: DataFrame) -> DataFrame:
    """(state, city_key, city): the name of each city, by state and accent-free key.

    Every cleaned row counts once for its customer's city and once for its
    seller's. The most used name wins, ties going to the smallest by code
    point. Spellings are counted first, so names are worked out per distinct
    spelling and not per row.
    """
    places = [F.struct(F.col(city).alias("city"), F.col(state).alias("state")) for _, _, city, state in PARTIES.values()]
    spellings = (
        cleaned.select(F.explode(F.array(*places)).alias("p"))
        .where(F.col("p.city").isNotNull())
        .groupBy("p.city", "p.state")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = (
        spellings.select(
            _state("state").alias("state"),
            fold_name(F.col("city")).alias("city_key"),
            squeeze_whitespace(F.lower(nfc(F.col("city")))).alias("name"),
            "n",
        )
        .groupBy("state", "city_key", "name")
        .agg(F.sum("n").alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("name").alias("name")))
    per_city = names.groupBy("state", "city_key").agg(best.alias("best"))
    return per_city.select("state", "city_key", F.col("best.name").alias("city"))


def standardize_addresses(df: DataFrame, names: DataFrame, zip_column: str, city: str, state: str) -> DataFrame:
    """``df`` with its zip prefix padded, its state in upper case and its city by the name in ``names``.

    Cities absent from ``names`` keep their own lower-case spelling; NULLs
    stay NULL. Standard addresses pass unchanged.
    """
    lookup = names.select(F.col("state").alias("_state"), F.col("city_key").alias("_key"), F.col("city").alias("_name"))
    keyed = df.withColumns({zip_column: zip_key(zip_column), state: _state(state), "_city_key": fold_name(F.col(city))})
    found = keyed.join(lookup, (F.col("_city_key") == F.col("_key")) & F.col(state).eqNullSafe(F.col("_state")), "left")
    own = squeeze_whitespace(F.lower(nfc(F.col(city))))
    return found.withColumn(city, F.coalesce("_name", own)).select(*df.columns)


def standardized_addresses(cleaned: DataFrame) -> DataFrame:
    """One row per customer and seller: party, party_id, zip_key, city and state.

    An id with several addresses keeps the one that sorts first, whole.
    """
    parties = None
    for party, columns in PARTIES.items():
        one = pick_row_per_key(cleaned.select(*columns), columns[:1], columns[1:])
        names = zip(columns, ["party_id", "zip_key", "city", "state"])
        rows = one.select(F.lit(party).alias("party"), *[F.col(c).alias(name) for c, name in names])
        parties = rows if parties is None else parties.unionByName(rows)
    return standardize_addresses(parties, city_names(cleaned), "zip_key", "city", "state")


def clean_tables(tables: dict[str, DataFrame], names: DataFrame) -> dict[str, DataFrame]:
    """The eight keyed tables, each cleaned on its own; keys stay unique.

    Customers and sellers get standard addresses, zip prefixes that pad to
    the same key become one row, category names lose outer white space and
    blank review comments become NULL. Cleaning the result again changes
    nothing.
    """
    out = dict(tables)
    for name, party in (("customers", "customer"), ("sellers", "seller")):
        out[name] = standardize_addresses(tables[name], names, *PARTIES[party][1:])
    out["geolocation"] = tables["geolocation"].select(
        zip_key("customer_zip_code_prefix").alias("customer_zip_code_prefix")
    ).distinct()
    categories = ["product_category_name", "product_category_name_english"]
    out["products"] = tables["products"].withColumns({c: strip_whitespace(c) for c in categories})
    comments = ["review_comment_title", "review_comment_message"]
    out["order_reviews"] = tables["order_reviews"].withColumns(
        {c: F.when(~F.col(c).rlike(r"^\s*\z"), F.col(c)) for c in comments}
    )
    return out


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables.
# ---------------------------------------------------------------------------


def standardized_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleaned feed's addresses, then standardize them."""
    path = new_work_dir(spark, "addresses")
    cleaned, _ = stage_cleaned_feed(read_table(spark, data_dir, "order_feed"), path)
    return standardized_addresses(cleaned)


def clean_normalized_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into the eight tables, clean each, write them and report their row counts."""
    work = new_work_dir(spark, "cleaned_tables")
    cleaned, _ = stage_cleaned_feed(read_table(spark, data_dir, "order_feed"), f"{work}/feed")
    paths = sink_parquet_tables(clean_tables(normalized_tables(cleaned), city_names(cleaned)), f"{work}/tables")
    return spark.createDataFrame(written_counts(spark, paths), "table_name string, row_count bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------


def _squeezed_sql(text: str) -> str:
    return f"trim(regexp_replace({text}, '\\s+', ' ', 'g'))"


def _party_sql(party: str) -> str:
    ident, zip_column, city, state = PARTIES[party]
    return f"""SELECT '{party}' AS party, {ident} AS party_id, {zip_column} AS zip, {city} AS city, {state} AS state,
  row_number() OVER (PARTITION BY {ident} ORDER BY {zip_column} NULLS LAST, {city} NULLS LAST, {state} NULLS LAST) AS rn
FROM clean_sales WHERE {ident} IS NOT NULL"""


STANDARDIZED_ADDRESSES_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}),
places AS (SELECT customer_city AS city, customer_state AS state FROM clean_sales
           UNION ALL SELECT seller_city, seller_state FROM clean_sales),
named AS (SELECT upper(trim(state)) AS state, {_squeezed_sql('lower(nfc_normalize(city))')} AS name, count(*) AS n
          FROM places WHERE city IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT state, strip_accents(name) AS city_key, name,
                  row_number() OVER (PARTITION BY state, strip_accents(name) ORDER BY n DESC, name) AS rn FROM named),
parties AS ({_party_sql('customer')} UNION ALL {_party_sql('seller')})
SELECT p.party, p.party_id, {zip_key_sql('p.zip')} AS zip_key, r.name AS city, upper(trim(p.state)) AS state
FROM parties p LEFT JOIN ranked r
  ON r.rn = 1 AND r.state IS NOT DISTINCT FROM upper(trim(p.state))
 AND r.city_key = strip_accents({_squeezed_sql('lower(nfc_normalize(p.city))')})
WHERE p.rn = 1
"""

CLEAN_NORMALIZED_TABLES_SQL = f"""
WITH clean_sales AS ({CLEAN_SALES_SQL}),
keys AS (
  SELECT DISTINCT 'customers' AS table_name, customer_unique_id AS k, '' AS k2 FROM clean_sales
  UNION ALL SELECT DISTINCT 'geolocation', {zip_key_sql('customer_zip_code_prefix')}, '' FROM clean_sales
  UNION ALL SELECT DISTINCT 'sellers', seller_id, '' FROM clean_sales
  UNION ALL SELECT DISTINCT 'products', product_id, '' FROM clean_sales
  UNION ALL SELECT DISTINCT 'order_reviews', review_id, '' FROM clean_sales
  UNION ALL SELECT DISTINCT 'order_payments', order_id, CAST(payment_sequential AS VARCHAR) FROM clean_sales
  UNION ALL SELECT DISTINCT 'orders', order_id, '' FROM clean_sales
  UNION ALL SELECT DISTINCT 'order_items', order_id, CAST(order_item_id AS VARCHAR) FROM clean_sales)
SELECT t.table_name, count(k) AS row_count
FROM (VALUES {", ".join(f"('{spec.name}')" for spec in TABLE_SPECS)}) t(table_name)
LEFT JOIN keys ON keys.table_name = t.table_name AND k2 IS NOT NULL GROUP BY t.table_name
"""
