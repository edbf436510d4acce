"""Zip-prefix geography: centroids, cleaned points, shipping distances."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrinho.functions.geo import COUNTRY_LAT_RANGE, EARTH_RADIUS_KM, haversine_km, in_country_box
from carrinho.functions.parse import zip_key
from carrinho.functions.text import nfc
from carrinho.plans.etl import CLEAN_SALES_SQL, clean_sales
from carrinho.session import materialize
from carrinho.sources.files import read_table


def _valid_points(geo: DataFrame) -> DataFrame:
    return geo.where(
        F.col("geolocation_zip_code_prefix").isNotNull()
        & in_country_box(F.col("geolocation_lat"), F.col("geolocation_lng"))
    ).withColumn("zip_key", zip_key("geolocation_zip_code_prefix"))


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Per standardized zip key: valid points (repeats count) and their mean latitude and longitude."""
    return (
        _valid_points(geo)
        .groupBy("zip_key")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
        )
    )


def clean_geolocation(geo: DataFrame) -> DataFrame:
    """Distinct standardized points: padded zip key, NFC lower-case trimmed city, upper-case state."""
    return (
        _valid_points(geo)
        .select(
            "zip_key",
            F.col("geolocation_lat").alias("lat"),
            F.col("geolocation_lng").alias("lng"),
            F.lower(F.trim(nfc(F.col("geolocation_city")))).alias("city"),
            F.upper(F.trim(F.col("geolocation_state"))).alias("state"),
        )
        .distinct()
    )


def line_zip_keys(cleaned: DataFrame) -> DataFrame:
    """Per order line with a seller: the zip keys of its customer (``_ck``) and seller (``_sk``)."""
    keyed = cleaned.where(F.col("order_id").isNotNull())
    customer_zip = keyed.groupBy("order_id").agg(F.min("customer_zip_code_prefix").alias("_cz"))
    line = (
        keyed.where(F.col("order_item_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("order_id", "order_item_id", "seller_id")
        .agg(F.min("seller_zip_code_prefix").alias("_sz"))
    )
    return line.join(customer_zip, "order_id").select(
        "seller_id", zip_key("_cz").alias("_ck"), zip_key("_sz").alias("_sk")
    )


def zip_coverage_gaps(cleaned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per side and zip key without a centre point: the order lines that distances leave out.

    Lines without a zip on a side are that side's NULL key; a line lacking
    both centres counts on both sides. Lines are counted per key before the
    comparison, so a busy zip prefix is one row there.
    """
    sides = F.array(
        F.struct(F.lit("customer").alias("side"), F.col("_ck").alias("zip_key")),
        F.struct(F.lit("seller").alias("side"), F.col("_sk").alias("zip_key")),
    )
    per_key = (
        line_zip_keys(cleaned)
        .select(F.explode(sides).alias("s"))
        .groupBy("s.side", "s.zip_key")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return per_key.join(centroids.select("zip_key"), "zip_key", "left_anti").select("side", "zip_key", "lines")


def nearby_zips(places: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """(zip_key, other_key, distance_km) of zip centres at most ``km`` apart.

    Centres are filed in a grid whose cells are at least ``km`` wide anywhere
    in the country, so a centre has its neighbours in its own cell and the
    eight around it.
    """
    lat_step = math.degrees(km / EARTH_RADIUS_KM) * 1.001
    lng_step = lat_step / math.cos(math.radians(max(map(abs, COUNTRY_LAT_RANGE)) + lat_step))
    cell = [F.floor(F.col("lat") / lat_step).alias("_y"), F.floor(F.col("lng") / lng_step).alias("_x")]
    around = F.array(*[F.struct(F.lit(y).alias("dy"), F.lit(x).alias("dx")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    filed = others.select(F.col("zip_key").alias("other_key"), F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), *cell)
    filed = filed.select("other_key", "_lat", "_lng", "_y", "_x", F.inline(around)).withColumns(
        {"_y": F.col("_y") + F.col("dy"), "_x": F.col("_x") + F.col("dx")}
    )
    pairs = places.select("zip_key", "lat", "lng", *cell).join(filed, ["_y", "_x"])
    distance = haversine_km(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"))
    return pairs.select("zip_key", "other_key", distance.alias("distance_km")).where(F.col("distance_km") <= km)


def sellers_near_customer_zips(cleaned: DataFrame, centroids: DataFrame, km: float = 100.0) -> DataFrame:
    """Sellers at most ``km`` from each customer zip prefix, by the centres of the prefixes."""
    centroids = materialize(centroids.select("zip_key", "lat", "lng"))  # one row per zip prefix
    customers = cleaned.where("customer_zip_code_prefix is not null").select(zip_key("customer_zip_code_prefix").alias("zip_key"))
    sellers = cleaned.where("seller_id is not null").groupBy("seller_id").agg(F.min("seller_zip_code_prefix").alias("zip"))
    sellers = sellers.select("seller_id", zip_key("zip").alias("other_key"))
    of_sellers = centroids.join(sellers.select(F.col("other_key").alias("zip_key")), "zip_key", "left_semi")
    pairs = nearby_zips(centroids.join(customers, "zip_key", "left_semi"), of_sellers, km)
    return pairs.join(sellers, "other_key").select(F.col("zip_key").alias("customer_zip"), "seller_id", "distance_km")


def customer_seller_distance(cleaned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per seller: lines with both zip centres known, and mean and max great-circle distance in km.

    The customer zip is the smallest prefix on the order's rows, the seller
    zip the smallest on the line's rows. The centroid table is bounded by
    the set of zip prefixes; Spark picks the join strategy from its size.
    """
    c = centroids.select("zip_key", "lat", "lng")
    cust = c.select(F.col("zip_key").alias("_ck"), F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    sell = c.select(F.col("zip_key").alias("_sk"), F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    joined = line_zip_keys(cleaned).join(cust, "_ck").join(sell, "_sk")
    km = haversine_km(F.col("_clat"), F.col("_clng"), F.col("_slat"), F.col("_slng"))
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.avg(km).alias("avg_km"), F.max(km).alias("max_km")
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables.
# ---------------------------------------------------------------------------


def zip_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_centroids(read_table(spark, data_dir, "zip_geolocation"))


def clean_geolocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_geolocation(read_table(spark, data_dir, "zip_geolocation"))


def sellers_near_customer_zips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_sales(read_table(spark, data_dir, "order_feed"))
    return sellers_near_customer_zips(cleaned, zip_centroids(read_table(spark, data_dir, "zip_geolocation")))


def customer_seller_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_sales(read_table(spark, data_dir, "order_feed"))
    return customer_seller_distance(cleaned, zip_centroids(read_table(spark, data_dir, "zip_geolocation")))


def zip_coverage_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_sales(read_table(spark, data_dir, "order_feed"))
    return zip_coverage_gaps(cleaned, zip_centroids(read_table(spark, data_dir, "zip_geolocation")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------


def zip_key_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '[0-9]{{1,4}}') THEN lpad(trim({col}), 5, '0') ELSE trim({col}) END"


_VALID_POINTS = f"""SELECT *, {zip_key_sql('geolocation_zip_code_prefix')} AS zip_key FROM zip_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
  AND geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -75 AND -33"""

ZIP_CENTROIDS_SQL = f"""
SELECT zip_key, count(*) AS points, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM ({_VALID_POINTS}) v GROUP BY zip_key
"""

CLEAN_GEOLOCATION_SQL = f"""
SELECT DISTINCT zip_key, geolocation_lat AS lat, geolocation_lng AS lng,
       lower(trim(nfc_normalize(geolocation_city))) AS city, upper(trim(geolocation_state)) AS state
FROM ({_VALID_POINTS}) v
"""

_ZIPS_CTE = f"""clean_sales AS ({CLEAN_SALES_SQL}),
cen AS ({ZIP_CENTROIDS_SQL}),
cz AS (SELECT order_id, min(customer_zip_code_prefix) AS z FROM clean_sales GROUP BY 1),
sz AS (SELECT order_id, order_item_id, seller_id, min(seller_zip_code_prefix) AS z FROM clean_sales
       WHERE order_item_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY 1, 2, 3)"""

ZIP_COVERAGE_GAPS_SQL = f"""
WITH {_ZIPS_CTE},
k AS (SELECT 'customer' AS side, {zip_key_sql('cz.z')} AS zip_key FROM sz JOIN cz USING (order_id)
      UNION ALL SELECT 'seller', {zip_key_sql('sz.z')} FROM sz)
SELECT side, zip_key, count(*) AS lines FROM k
WHERE zip_key IS NULL OR zip_key NOT IN (SELECT zip_key FROM cen) GROUP BY side, zip_key
"""

CUSTOMER_SELLER_DISTANCE_SQL = f"""
WITH {_ZIPS_CTE},
j AS (SELECT sz.seller_id, c1.lat AS clat, c1.lng AS clng, c2.lat AS slat, c2.lng AS slng
      FROM sz JOIN cz USING (order_id)
      JOIN cen c1 ON c1.zip_key = {zip_key_sql('cz.z')}
      JOIN cen c2 ON c2.zip_key = {zip_key_sql('sz.z')}),
d AS (SELECT seller_id, 2 * 6371.0 * asin(least(1.0, sqrt(
        pow(sin(radians(slat - clat) / 2), 2) + cos(radians(clat)) * cos(radians(slat)) * pow(sin(radians(slng - clng) / 2), 2)
      ))) AS km FROM j)
SELECT seller_id, count(*) AS lines, avg(km) AS avg_km, max(km) AS max_km FROM d GROUP BY seller_id
"""

SELLERS_NEAR_CUSTOMER_ZIPS_SQL = f"""
WITH {_ZIPS_CTE},
c AS (SELECT DISTINCT {zip_key_sql('customer_zip_code_prefix')} AS zip_key FROM clean_sales WHERE customer_zip_code_prefix IS NOT NULL),
s AS (SELECT seller_id, min(seller_zip_code_prefix) AS z FROM clean_sales WHERE seller_id IS NOT NULL GROUP BY 1),
p AS (SELECT a.zip_key AS customer_zip, s.seller_id, a.lat AS clat, a.lng AS clng, b.lat AS slat, b.lng AS slng
      FROM c JOIN cen a USING (zip_key), s JOIN cen b ON b.zip_key = {zip_key_sql('s.z')}),
d AS (SELECT customer_zip, seller_id, 2 * 6371.0 * asin(least(1.0, sqrt(
        pow(sin(radians(slat - clat) / 2), 2) + cos(radians(clat)) * cos(radians(slat)) * pow(sin(radians(slng - clng) / 2), 2)
      ))) AS distance_km FROM p)
SELECT * FROM d WHERE distance_km <= 100
"""
