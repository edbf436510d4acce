"""Addresses, cleaned tables, quarantine repair and incremental runs, on small made-up feeds."""

import os
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from carrinho.layout import TABLE_SPECS
from carrinho.plans import addresses, analytics, delivery_risk, etl, sales, updates
from carrinho.sources.files import read_table
from carrinho.sources.versions import publish_tables, published_tables
from tests.feed_rows import feed_df, line


def _buyer(i, city, state="SP", **extra):
    return line(f"o{i}", f"c{i}", 1, 1, "delivered", customer_unique_id=f"u{i}", customer_city=city, customer_state=state, **extra)


def _city_feed(spark):
    return feed_df(
        spark,
        [
            _buyer(1, "São Paulo", customer_zip_code_prefix="1001"),
            _buyer(2, " SÃO  PAULO", " sp "),
            _buyer(3, "são paulo"),  # decomposed accent
            _buyer(4, "Sao Paulo"),
            _buyer(5, "sao paulo", "RJ"),  # another state's city keeps its own name
            _buyer(6, None, None, customer_zip_code_prefix=""),
            _buyer(7, "SAO PAULO", None),
        ],
    )


def test_one_spelling_per_city_and_state(spark):
    got = {r.party_id: (r.zip_key, r.city, r.state) for r in addresses.standardized_addresses(etl.clean_sales(_city_feed(spark))).collect()}
    assert got == {
        "u1": ("01001", "são paulo", "SP"),
        "u2": (None, "são paulo", "SP"),
        "u3": (None, "são paulo", "SP"),
        "u4": (None, "são paulo", "SP"),
        "u5": (None, "sao paulo", "RJ"),
        "u6": ("", None, None),
        "u7": (None, "sao paulo", None),
    }


def test_cleaning_cleaned_tables_changes_nothing(spark, small_dir):
    cleaned = etl.clean_sales(read_table(spark, small_dir, "order_feed"))
    names = addresses.city_names(cleaned)
    once = addresses.clean_tables(etl.normalized_tables(cleaned), names)
    twice = addresses.clean_tables(once, names)
    for spec in TABLE_SPECS:
        a, b = once[spec.name], twice[spec.name]
        assert a.columns == list(spec.columns)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), spec.name
        assert a.groupBy(*spec.key).count().where("count > 1").isEmpty(), spec.name


def test_repair_returns_or_keeps_every_quarantined_row(spark, scratch):
    feed = feed_df(
        spark,
        [
            line("o1", "c1", 1, 1, " Delivered "),
            line("o2", "c2", 1, 1, "shipped", ts=" 2018-01-02T03:04:05"),
            line("o3", "c3", 1, 1, "shipped", price="12,5"),
            line("o4", "c4", 1, 1, "shipped", price="1,234"),  # thousands or decimals: not guessed
            line("o5", "c5", 1, 1, "shipped", ts="2018-01-02"),
            line("o6", "c6", 1, 1, "CANCELED", price="3,50"),
            line("o7", "c7", 1, 1, "shipped"),
        ],
    )
    publish_tables(spark, scratch, {"quarantine": etl.rejected_rows(feed)})
    for _ in range(2):  # the second run finds nothing more and loses nothing
        back = etl.repair_quarantine(spark, scratch).collect()
        assert {r.order_id: r.sales_price for r in back} == {"o1": 9.0, "o2": 9.0, "o3": 12.5}
    left = {r.order_id: (r.order_status, r.price, r.reject_reason) for r in published_tables(spark, scratch)["quarantine"].collect()}
    assert left == {
        "o4": ("shipped", "1,234", "missing_required"),
        "o5": ("shipped", "9", "missing_required"),
        "o6": ("CANCELED", "3,50", "invalid_status"),
    }


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_applying_the_same_updates_twice_moves_no_key(spark, medium_dir, scratch):
    feed, ups = read_table(spark, medium_dir, "order_feed"), read_table(spark, medium_dir, "order_feed_updates")
    publish_tables(spark, scratch, etl.normalized_tables(etl.clean_sales(feed)))
    first = updates.apply_updates_to_tables(spark, scratch, feed, ups).collect()
    again = updates.apply_updates_to_tables(spark, scratch, feed, ups).collect()
    assert any(r.added_keys or r.removed_keys for r in first)
    assert [(r.table_name, 0, 0, r.row_count) for r in first] == [tuple(r) for r in again]
    whole, stored = etl.normalized_tables(etl.clean_sales(updates.merge_updates(feed, ups))), published_tables(spark, scratch)
    assert all(_same(stored[name], table) for name, table in whole.items())


def test_a_run_stopped_at_any_write_leaves_the_earlier_tables_and_can_be_repeated(spark, small_dir, scratch, monkeypatch):
    feed, ups = read_table(spark, small_dir, "order_feed"), read_table(spark, small_dir, "order_feed_updates")
    before = etl.normalized_tables(etl.clean_sales(feed))
    publish_tables(spark, scratch, before)
    save, writes, last = DataFrameWriter.parquet, [], DataFrameWriter.json

    def stops_at(n):
        def parquet(self, path, *args, **options):
            writes.append(path)
            if len(writes) == n:
                raise RuntimeError("stopped")
            save(self, path, *args, **options)

        return parquet

    def no_switch(self, *args, **options):
        raise RuntimeError("stopped")

    for n in (1, 2, 3, 10, None):  # staged rows, the first and the last table, and the switch to the new version
        writes.clear()
        with monkeypatch.context() as broken:
            broken.setattr(DataFrameWriter, "parquet", stops_at(n))
            broken.setattr(DataFrameWriter, "json", no_switch)
            with pytest.raises(RuntimeError, match="stopped"):
                updates.apply_updates_to_tables(spark, scratch, feed, ups)
        stored = published_tables(spark, scratch)
        assert _same(stored["customers"], before["customers"]) and _same(stored["order_items"], before["order_items"])
    assert DataFrameWriter.json is last
    updates.apply_updates_to_tables(spark, scratch, feed, ups)
    whole, stored = etl.normalized_tables(etl.clean_sales(updates.merge_updates(feed, ups))), published_tables(spark, scratch)
    assert all(_same(stored[name], table) for name, table in whole.items())


def test_monthly_refresh_leaves_untouched_months_alone(spark, scratch):
    feed = feed_df(spark, [line(f"o{m}", "c", 1, 1, "delivered", ts=f"2023-0{m}-05 10:00:00") for m in (1, 2, 3)])
    canceled = dict(line("o2", "c", 1, 1, "canceled", ts="2023-02-05 10:00:00"), change_id=1, extracted_at=datetime(2023, 4, 1))
    path = f"{scratch}/monthly"
    updates.write_monthly(sales.monthly_sales_totals(sales.sales_lines(etl.clean_sales(feed))), path)
    files = {m: sorted(os.listdir(f"{path}/month=2023-0{m}-01")) for m in (1, 2, 3)}
    out = updates.refresh_monthly_sales(spark, path, feed, feed_df(spark, [canceled], updates=True))
    assert sorted(str(r.month) for r in out.collect()) == ["2023-01-01", "2023-03-01"]
    assert [m for m in files if sorted(os.listdir(f"{path}/month=2023-0{m}-01")) != files[m]] == [2]


def test_backtest_never_looks_ahead(spark, small_dir):
    lines = sales.sales_lines_enriched_job(spark, small_dir)
    whole = {r.month: r.forecast_revenue for r in analytics.sales_forecast_backtest(lines).collect()}
    cut = sorted(whole)[len(whole) // 2]
    later = F.when(F.col("order_date") >= F.lit(cut), F.col("sales_price") * 10).otherwise(F.col("sales_price"))
    changed = {r.month: r.forecast_revenue for r in analytics.sales_forecast_backtest(lines.withColumn("sales_price", later)).collect()}
    for month in (m for m in whole if m <= cut):
        assert abs(whole[month] - changed[month]) < 1e-6 * max(1.0, abs(whole[month]))


def test_late_risk_ranks_orders_that_later_arrived_late_first(spark, medium_dir):
    risk = {r.order_id: r.late_probability for r in delivery_risk.late_delivery_risk_job(spark, medium_dir).collect()}
    assert all(0 <= p <= 1 for p in risk.values())
    later = delivery_risk.delivery_examples(etl.clean_sales(updates.latest_versions(read_table(spark, medium_dir, "order_feed_updates"))))
    known = [(risk[r.order_id], r.late) for r in later.where("late IS NOT NULL").collect() if r.order_id in risk]
    late, punctual = ([p for p, was_late in known if was_late == side] for side in (1.0, 0.0))
    assert len(late) >= 25 and len(punctual) >= 25
    right = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    assert right >= 0.75 * len(late) * len(punctual)
    assert abs(sum(p for p, _ in known) - len(late)) < 0.1 * len(known)


def test_late_risk_is_unknown_without_a_late_example(spark):
    day = datetime(2018, 1, 9)
    feed = feed_df(
        spark,
        [
            line("o1", "c1", 1, 1, "delivered", order_delivered_customer_date=day, order_estimated_delivery_date=day),
            line("o2", "c2", 1, 1, "shipped"),
        ],
    )
    assert [tuple(r) for r in delivery_risk.late_delivery_risk(etl.clean_sales(feed)).collect()] == [("o2", None)]


def test_one_pass_gives_the_updated_feed_and_the_changed_rows(spark, small_dir):
    feed, ups = read_table(spark, small_dir, "order_feed"), read_table(spark, small_dir, "order_feed_updates")
    sales = updates.sales_around_updates(feed, ups)
    merged, changed = etl.clean_sales(updates.merge_updates(feed, ups)), updates.changed_sales(feed, ups)
    for state, expected in (("before", merged), ("kept", changed)):
        found = sales.where(sales["state"] != state).drop("state")
        assert found.count() == expected.count()
        assert found.exceptAll(expected).isEmpty()
