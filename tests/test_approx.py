"""Approximate and sampling queries against exact answers computed by DuckDB."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carrinho.plans import analytics, sales
from tests.helpers import duck


@pytest.fixture(scope="module")
def exact(medium_dir):
    con = duck(medium_dir)
    con.execute(f"CREATE TABLE lines AS {sales.SALES_LINES_SQL}")
    return con


def test_distinct_customers_within_five_percent(spark, medium_dir, exact):
    want = dict(
        exact.execute(
            "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_unique_id) FROM lines GROUP BY 1"
        ).fetchall()
    )
    got = analytics.approx_distinct_customers_by_month_job(spark, medium_dir).collect()
    assert {r.month for r in got} == set(want)
    for r in got:
        assert abs(r.approx_customers - want[r.month]) <= 0.05 * want[r.month]


def test_distinct_customers_of_any_period_come_from_stored_months(spark, medium_dir, exact, scratch):
    lines = sales.sales_lines_enriched_job(spark, medium_dir)
    months = [m for (m,) in exact.execute("SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) FROM lines ORDER BY 1").fetchall()]
    analytics.store_month_summaries(lines, scratch)
    analytics.store_month_summaries(lines.where(F.date_trunc("month", "order_date") == F.lit(months[3])), scratch)  # one again
    got = {(r.from_month, r.to_month): r.approx_customers for r in analytics.distinct_customers_by_period(spark, scratch).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for a, b in [(months[0], months[0]), (months[0], months[-1]), (months[3], months[9]), (months[-2], months[-1])]:
        count = "SELECT count(DISTINCT customer_unique_id) FROM lines WHERE CAST(date_trunc('month', order_date) AS DATE) BETWEEN ? AND ?"
        want = exact.execute(count, [a, b]).fetchall()[0][0]
        assert abs(got[a, b] - want) <= 0.05 * want


def test_price_percentiles_within_rank_bound(spark, medium_dir, exact):
    prices = {}
    for c, p in exact.execute(
        "SELECT product_category_name_english, sales_price FROM lines WHERE product_category_name_english IS NOT NULL"
    ).fetchall():
        prices.setdefault(c, []).append(p)
    for r in analytics.approx_price_percentiles_by_category_job(spark, medium_dir).collect():
        v = sorted(prices[r.product_category_name_english])
        n = len(v)
        assert r.lines == n
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert any(abs(k - math.ceil(q * n)) <= 0.01 * n + 1 for k in ranks)


def test_top_products_bounds(spark, medium_dir, exact):
    n = exact.execute("SELECT count(*) FROM lines").fetchall()[0][0]
    units = dict(exact.execute("SELECT product_id, count(*) FROM lines WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.product_id: r.est_units for r in analytics.approx_top_products_job(spark, medium_dir).collect()}
    assert all(p in got for p, u in units.items() if u >= 0.002 * n)
    assert all(units.get(p, 0) >= 0.001 * n for p in got)
    assert all(abs(e - units[p]) <= 0.001 * n for p, e in got.items())


def test_stratified_sample_bound_and_repeatability(spark, medium_dir, exact):
    per_state = dict(
        exact.execute(
            "SELECT customer_state, count(*) FROM (SELECT order_id, min(customer_state) AS customer_state FROM lines "
            "GROUP BY 1) o WHERE customer_state IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    first = analytics.stratified_order_sample_job(spark, medium_dir).collect()
    again = analytics.stratified_order_sample_job(spark, medium_dir).collect()
    assert sorted(first) == sorted(again)
    assert len({r.order_id for r in first}) == len(first)
    kept = Counter(r.customer_state for r in first)
    for state, n in per_state.items():
        assert abs(kept.get(state, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
