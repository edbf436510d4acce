"""Physical-plan properties: pruning, pushdown, shuffle counts, no Python in the ETL path."""

from carrinho.layout import TABLES_BY_NAME
from carrinho.operators.normalize import build_table
from carrinho.plans.etl import clean_sales
from carrinho.plans.sales import monthly_sales_totals, sales_lines
from carrinho.sources.files import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_narrow_stage(spark, small_dir):
    plan = _plan(clean_sales(read_table(spark, small_dir, "order_feed")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_table_build_shuffles_once_and_prunes(spark, small_dir):
    cleaned = clean_sales(read_table(spark, small_dir, "order_feed"))
    t = build_table(cleaned, TABLES_BY_NAME["order_items"])
    plan = t._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    scan = t._jdf.queryExecution().sparkPlan().toString()
    assert "review_comment_message" not in scan
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)" in scan or "IsNotNull(order_id)" in scan


def test_monthly_totals_filters_reach_the_scan(spark, small_dir):
    df = monthly_sales_totals(sales_lines(clean_sales(read_table(spark, small_dir, "order_feed"))))
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "In(order_status, [delivered,shipped])" in scan
    assert "customer_city" not in scan
