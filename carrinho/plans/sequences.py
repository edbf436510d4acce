"""What customers buy one after the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrinho.plans.etl import clean_sales
from carrinho.plans.sales import SALES_LINES_SQL, sales_lines
from carrinho.session import materialize
from carrinho.sources.files import read_table


def category_purchase_sequences(lines: DataFrame, min_customers: int = 3, min_share: float = 0.001) -> DataFrame:
    """Series of categories that customers buy in this order, each at a later purchase than the one before.

    Lists every series of two or more that at least ``min_customers`` and the
    share ``min_share`` of all customers follow, with ``next_share``: of those
    who followed all but its last step, how many went on to it. Series grow by
    one category a round, and only from series that are common enough
    themselves. A customer counts with the earliest way to follow a series,
    which leaves the most purchases to go on with.
    """
    category = F.col("product_category_name_english").alias("category")
    known = lines.where("customer_unique_id is not null and product_category_name_english is not null")
    bought = materialize(known.select("customer_unique_id", category, F.col("order_date").alias("at")).distinct())
    least = max(min_customers, min_share * bought.select("customer_unique_id").distinct().count())

    matches = bought.groupBy("customer_unique_id", F.array("category").alias("pattern")).agg(
        F.min("at").alias("since"), F.lit(None).cast("bigint").alias("before")
    )
    found = []
    while True:
        matches = materialize(matches)
        common = matches.groupBy("pattern").agg(F.count("*").alias("customers"), F.min("before").alias("before"))
        common = materialize(common.where(F.col("customers") >= least))
        found.append(common)
        if common.isEmpty():
            break
        if len(found) == 1:
            bought = bought.join(common.select(F.col("pattern")[0].alias("category")), "category", "left_semi")
        followed = matches.drop("before").join(common.select("pattern", F.col("customers").alias("before")), "pattern")
        longer = F.concat("pattern", F.array("category")).alias("pattern")
        matches = (
            followed.join(bought, "customer_unique_id")
            .where("at > since")
            .groupBy("customer_unique_id", longer)
            .agg(F.min("at").alias("since"), F.min("before").alias("before"))
        )
    return reduce(DataFrame.unionByName, found).where(F.size("pattern") > 1).select(
        F.array_join("pattern", " > ").alias("pattern"),
        F.size("pattern").alias("steps"),
        "customers",
        (F.col("customers") / F.col("before")).alias("next_share"),
    )


def category_purchase_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_purchase_sequences(sales_lines(clean_sales(read_table(spark, data_dir, "order_feed"))))


# Reference SQL (DuckDB dialect).
CATEGORY_PURCHASE_SEQUENCES_SQL = f"""
WITH RECURSIVE lines AS ({SALES_LINES_SQL}),
b AS (SELECT DISTINCT customer_unique_id AS c, product_category_name_english AS k, order_date AS d FROM lines
      WHERE customer_unique_id IS NOT NULL AND product_category_name_english IS NOT NULL),
m AS (SELECT c, [k] AS p, min(d) AS d FROM b GROUP BY ALL
      UNION ALL
      SELECT m.c, list_append(m.p, b.k) AS p, min(b.d) AS d FROM m JOIN b ON b.c = m.c AND b.d > m.d GROUP BY ALL),
n AS (SELECT p, count(*) AS customers FROM m GROUP BY p)
SELECT array_to_string(n.p, ' > ') AS pattern, len(n.p)::INT AS steps, n.customers, n.customers / q.customers AS next_share
FROM n JOIN n q ON q.p = n.p[:-2]
WHERE len(n.p) > 1 AND n.customers >= 3 AND 1000 * n.customers >= (SELECT count(DISTINCT c) FROM b)
"""
