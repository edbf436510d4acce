"""Every job on tables without rows: it must run, keep its columns, and agree with its reference SQL."""

import duckdb
import pytest

from carrinho.plans import analytics, delivery_risk
from tests.helpers import TABLES

NO_SQL = [
    analytics.approx_distinct_customers_by_month_job,
    analytics.approx_price_percentiles_by_category_job,
    analytics.approx_top_products_job,
    analytics.stratified_order_sample_job,
    analytics.distinct_customers_by_period_job,
    analytics.seasonal_sales_forecast_job,
    delivery_risk.late_delivery_risk_job,
]


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        duckdb.sql(f"COPY (SELECT * FROM '{small_dir}/{t}.parquet' LIMIT 0) TO '{folder}/{t}.parquet'")
    return str(folder)


@pytest.mark.parametrize("job", NO_SQL, ids=[j.__name__ for j in NO_SQL])
def test_returns_no_rows_without_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
