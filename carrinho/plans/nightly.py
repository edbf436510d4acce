"""The nightly run: one updated feed, everything derived from it, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrinho.layout import TABLE_SPECS
from carrinho.plans.analytics import NEXT_MONTH_SALES_FORECAST_BODY, next_month_sales_forecast
from carrinho.plans.etl import clean_sales, clean_sales_sql, normalized_tables, table_sql
from carrinho.plans.sales import SALES_CUBE_BODY, sales_cube, sales_lines, sales_lines_sql
from carrinho.plans.updates import MERGE_UPDATES_INTO_FEED_SQL, merge_updates, staged
from carrinho.session import new_work_dir
from carrinho.sources.files import read_table, run_concurrently
from carrinho.sources.versions import publish_tables


def nightly_sales_run(spark: SparkSession, root: str, feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Publish the cleaned updated feed, its eight tables, the sales cube and next month's forecast under ``root``.

    Readers (``published_tables``) see the earlier run until all outputs are
    written. A run that stopped can be started again. Returns output_name and
    row_count.
    """
    cleaned = staged(clean_sales(merge_updates(feed, updates)), "cleaned")
    lines = staged(sales_lines(cleaned), "lines")
    outputs = {
        "cleaned_sales": cleaned,
        **normalized_tables(cleaned),
        "final_metrics": sales_cube(lines),
        "next_month_sales": next_month_sales_forecast(lines),
    }
    published = publish_tables(spark, root, outputs)
    counts = run_concurrently(lambda name: (name, published[name].count()), list(outputs))
    return spark.createDataFrame(counts, "output_name string, row_count bigint")


def nightly_sales_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, updates = read_table(spark, data_dir, "order_feed"), read_table(spark, data_dir, "order_feed_updates")
    return nightly_sales_run(spark, new_work_dir(spark, "nightly"), feed, updates)


# Reference SQL (DuckDB dialect).
_MERGED = f"({MERGE_UPDATES_INTO_FEED_SQL}) merged"
_OUTPUTS = {
    "cleaned_sales": "SELECT * FROM clean_sales",
    **{spec.name: table_sql(spec.name) for spec in TABLE_SPECS},
    "final_metrics": SALES_CUBE_BODY,
    "next_month_sales": NEXT_MONTH_SALES_FORECAST_BODY,
}
NIGHTLY_SALES_RUN_SQL = (
    f"WITH clean_sales AS ({clean_sales_sql(_MERGED)}), lines AS ({sales_lines_sql(_MERGED)})\n"
    + "\nUNION ALL\n".join(f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({sql}) o" for name, sql in _OUTPUTS.items())
)
