"""Whole-job laws: re-runs, upsert idempotency, write-then-read round trips, model sanity."""

import math

import numpy as np
from pyspark.sql import functions as F

from carrinho.layout import TABLES_BY_NAME
from carrinho.operators.normalize import build_table
from carrinho.plans import analytics, sales, updates
from carrinho.plans.etl import AUDIT_METRICS, clean_sales, run_etl
from carrinho.sources.files import read_table
from carrinho.sources.versions import publish_tables, published_tables


def test_run_etl_twice_gives_same_counts_and_keys(spark, small_dir, scratch):
    src = f"{small_dir}/order_feed.parquet"
    a = {r.metric: r.row_count for r in run_etl(spark, src, f"{scratch}/t", f"{scratch}/s").collect()}
    keys_a = spark.read.parquet(f"{scratch}/t/orders").select("order_id").collect()
    b = {r.metric: r.row_count for r in run_etl(spark, src, f"{scratch}/t", f"{scratch}/s").collect()}
    keys_b = spark.read.parquet(f"{scratch}/t/orders").select("order_id").collect()
    assert a == b and sorted(keys_a) == sorted(keys_b)
    assert sum(a[m] for m in AUDIT_METRICS[1:]) == a["input_rows"]


def test_upserts_are_idempotent(spark, small_dir, scratch):
    feed = read_table(spark, small_dir, "order_feed")
    ups = read_table(spark, small_dir, "order_feed_updates")
    publish_tables(spark, scratch, {n: build_table(clean_sales(feed), TABLES_BY_NAME[n]) for n in ("orders", "order_reviews")})
    once = updates.upsert_orders(spark, scratch, ups).collect()
    twice = updates.upsert_orders(spark, scratch, ups).collect()
    assert sorted(once) == sorted(twice)
    r1 = updates.upsert_reviews(spark, scratch, feed, ups).collect()
    r2 = updates.upsert_reviews(spark, scratch, feed, ups).collect()
    assert sorted(r1) == sorted(r2)
    assert sorted(published_tables(spark, scratch)["orders"].collect()) == sorted(twice)


def test_items_by_month_round_trip(spark, small_dir, scratch):
    lines = sales.sales_lines(clean_sales(read_table(spark, small_dir, "order_feed")))
    counts = sales.write_items_by_month(lines, f"{scratch}/items")
    assert sum(r.row_count for r in counts.collect()) == lines.count()
    back = spark.read.parquet(f"{scratch}/items").drop("purchase_month")
    assert back.exceptAll(lines).count() == 0


def _monthly_lines(spark, revenue, first_month=0):
    """One made-up line in each month from January 2021 on, with the given revenue."""
    rows = []
    for i, value in enumerate(revenue, first_month):
        rows.append((f"o{i}", 1, f"{2021 + i // 12}-{i % 12 + 1:02d}-15 10:00:00", float(value), 1.0))
    schema = "order_id string, order_item_id int, ts string, sales_price double, freight_value double"
    return spark.createDataFrame(rows, schema).select(
        "order_id", "order_item_id", F.to_timestamp_ntz("ts").alias("order_date"), "sales_price", "freight_value"
    )


def test_seasonal_forecast_reduces_to_trend_without_seasonality(spark):
    out = analytics.seasonal_sales_forecast(_monthly_lines(spark, [100 + 10 * m for m in range(24)])).first()
    assert math.isclose(out.seasonal_index, 1.0, rel_tol=1e-9)
    assert math.isclose(out.forecast_revenue, 100.0 + 10 * 24, rel_tol=1e-9)


def test_seasonal_forecast_knows_the_yearly_peak(spark):
    # November sells three times as much. The series ends before a November and before an ordinary month.
    year = [100] * 10 + [300, 100]
    peak = analytics.seasonal_sales_forecast(_monthly_lines(spark, (year * 4)[:46])).first()
    plain = analytics.seasonal_sales_forecast(_monthly_lines(spark, (year * 4)[:44])).first()
    assert str(peak.forecast_month) == "2024-11-01" and peak.seasonal_years == 3
    assert 270 < peak.forecast_revenue < 330 and 85 < plain.forecast_revenue < 115


def test_review_components_match_brute_force(spark, small_dir):
    cleaned = clean_sales(read_table(spark, small_dir, "order_feed"))
    got = {r.order_id: (r.component_id, r.component_size) for r in analytics.review_order_components(cleaned).collect()}
    pairs = cleaned.where("order_id is not null and review_id is not null").select("review_id", "order_id").distinct().collect()
    by_review = {}
    for r in pairs:
        by_review.setdefault(r.review_id, set()).add(r.order_id)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for orders in by_review.values():
        orders = sorted(orders)
        for o in orders[1:]:
            a, b = find(orders[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for o in parent:
        groups.setdefault(find(o), []).append(o)
    want = {o: (min(m), len(m)) for m in groups.values() if len(m) >= 2 for o in m}
    assert got == want


def test_run_etl_from_csv_matches_parquet_run(spark, small_dir, scratch):
    from carrinho.sources.files import write_csv_for_exchange

    write_csv_for_exchange(read_table(spark, small_dir, "order_feed"), f"{scratch}/csv")
    from_csv = {r.metric: r.row_count for r in run_etl(spark, f"{scratch}/csv", f"{scratch}/a", f"{scratch}/sa", file_format="csv").collect()}
    from_parquet = {
        r.metric: r.row_count
        for r in run_etl(spark, f"{small_dir}/order_feed.parquet", f"{scratch}/b", f"{scratch}/sb").collect()
    }
    assert from_csv == from_parquet
    a = spark.read.parquet(f"{scratch}/a/order_reviews")
    b = spark.read.parquet(f"{scratch}/b/order_reviews")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_run_etl_fails_before_writing_when_a_column_is_missing(spark, small_dir, scratch):
    import os

    import pytest

    read_table(spark, small_dir, "order_feed").drop("seller_state").write.parquet(f"{scratch}/feed")
    with pytest.raises(ValueError):
        run_etl(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/stage")
    assert not os.path.exists(f"{scratch}/out") and not os.path.exists(f"{scratch}/stage")


def test_refresh_drops_a_month_that_loses_all_lines(spark, scratch):
    from tests.feed_rows import feed_df, line

    # Made-up feed: one order in January, one in February; the update cancels the February order.
    feed = feed_df(
        spark,
        [
            line("o1", "c1", 1, 1, "delivered", ts="2023-01-05 10:00:00", price="10"),
            line("o2", "c2", 1, 1, "delivered", ts="2023-02-05 10:00:00", price="20"),
        ],
    )
    ups = feed_df(
        spark,
        [dict(line("o2", "c2", 1, 1, "canceled", ts="2023-02-05 10:00:00", price="20"),
              change_id=1, extracted_at=__import__("datetime").datetime(2023, 3, 1))],
        updates=True,
    )
    path = f"{scratch}/monthly"
    updates.write_monthly(sales.monthly_sales_totals(sales.sales_lines(clean_sales(feed))), path)
    out = updates.refresh_monthly_sales(spark, path, feed, ups)
    assert [(str(r.month), r.orders) for r in out.orderBy("month").collect()] == [("2023-01-01", 1)]


def test_items_by_month_replaces_only_written_months(spark, small_dir, scratch):
    lines = sales.sales_lines(clean_sales(read_table(spark, small_dir, "order_feed")))
    first = {r.purchase_month: r.row_count for r in sales.write_items_by_month(lines, f"{scratch}/items").collect()}
    month = sorted(first)[0]
    one = lines.where(F.date_format("order_date", "yyyy-MM") == month).limit(1)
    again = {r.purchase_month: r.row_count for r in sales.write_items_by_month(one, f"{scratch}/items").collect()}
    assert again[month] == 1
    assert {m: c for m, c in again.items() if m != month} == {m: c for m, c in first.items() if m != month}


def test_run_etl_refuses_output_overlapping_the_source(spark, small_dir, scratch):
    import pytest

    src = f"{small_dir}/order_feed.parquet"
    with pytest.raises(ValueError):
        run_etl(spark, src, f"{src}/tables", f"{scratch}/stage")
    with pytest.raises(ValueError):
        run_etl(spark, src, f"{scratch}/tables", small_dir)


def test_approximate_profile_is_close_to_exact(spark, small_dir):
    from carrinho.plans.quality import column_profile

    feed = read_table(spark, small_dir, "order_feed")
    exact = {r.column_name: r for r in column_profile(feed).collect()}
    approx = {r.column_name: r for r in column_profile(feed, exact=False).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        a = approx[c]
        assert (a.rows, a.nulls, a.blanks) == (e.rows, e.nulls, e.blanks)
        assert abs(a.distinct_values - e.distinct_values) <= max(2, 0.05 * e.distinct_values)
