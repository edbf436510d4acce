"""Streams resume after a stop without losing or doubling rows."""

from datetime import datetime

from pyspark.sql import functions as F

from carrinho.layout import UPDATE_SCHEMA
from carrinho.sources.files import read_table
from carrinho.streaming import feeds
from carrinho.streaming.feeds import (
    current_daily_order_counts,
    current_seller_revenue,
    stream_clean_updates,
    stream_daily_order_counts,
    stream_seller_revenue,
)
from tests.feed_rows import feed_df, line
from tests.helpers import assert_same, duck


def _piece(df, i, parts):
    # Split the table into a few files that "arrive" one after another.
    return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i)


def test_clean_updates_resume_after_stop(spark, small_dir, scratch):
    updates = read_table(spark, small_dir, "order_feed_updates")
    doubled = updates.unionByName(updates)  # re-sent rows must not double
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for i in range(4):
        _piece(doubled, i, 4).write.parquet(f"{scratch}/in/part{i}")
        # Same checkpoint across restarts over a growing folder of files.
        stream_clean_updates(spark, f"{scratch}/in/*", out, ck, max_files_per_trigger=1)
    want = duck(small_dir).execute(feeds.STREAM_CLEAN_UPDATES_SQL).df()
    assert_same(spark.read.parquet(out).toPandas(), want)


def test_running_metrics_resume_after_stop(spark, small_dir, scratch):
    feed = read_table(spark, small_dir, "order_feed")
    doubled = feed.unionByName(feed)
    for i in range(3):
        _piece(doubled, i, 3).write.parquet(f"{scratch}/in/part{i}")
        stream_daily_order_counts(spark, f"{scratch}/in/*", f"{scratch}/counts", f"{scratch}/ck1")
        stream_seller_revenue(spark, f"{scratch}/in/*", f"{scratch}/rev", f"{scratch}/ck2")
    con = duck(small_dir)
    assert_same(
        current_daily_order_counts(spark, f"{scratch}/counts").toPandas(),
        con.execute(feeds.STREAM_DAILY_ORDER_COUNTS_SQL).df(),
    )
    assert_same(
        current_seller_revenue(spark, f"{scratch}/rev").toPandas(),
        con.execute(feeds.STREAM_SELLER_REVENUE_SQL).df(),
    )


def test_overdue_handovers_follow_late_rows_and_resume(spark, scratch):
    def extract(n, day, order="o1", **values):  # made-up extracts of orders due on the 10th
        row = line(order, "c", 1, 1, "shipped", seller_id="s", shipping_limit_date="2023-05-10 00:00:00", **values)
        return dict(row, change_id=n, extracted_at=datetime(2023, 5, day))

    def alerts(*rows):
        feed_df(spark, list(rows), updates=True).write.mode("append").parquet(f"{scratch}/in")
        feeds.stream_overdue_handovers(spark, f"{scratch}/in", f"{scratch}/log", f"{scratch}/checkpoint")
        return {(r.order_id, r.handed_over_at) for r in feeds.current_overdue_handovers(spark, f"{scratch}/log").collect()}

    assert alerts(extract(1, 8), extract(2, 8, "o2")) == set()  # the limit lies ahead
    assert alerts(extract(3, 12, None)) == {("o1", None), ("o2", None)}
    handed = datetime(2023, 5, 9)
    assert alerts(extract(4, 13, order_delivered_carrier_date=handed)) == {("o1", handed), ("o2", None)}
    assert alerts(extract(5, 9, "o2", order_delivered_carrier_date=handed), extract(1, 8)) == {("o1", handed)}


def test_jobs_stream_tables_stored_as_folders(spark, small_dir, scratch):
    for name in ("order_feed", "order_feed_updates"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (feeds.stream_clean_updates_job, feeds.stream_daily_order_counts_job, feeds.stream_seller_revenue_job):
        assert_same(job(spark, scratch).toPandas(), job(spark, small_dir).toPandas())


def test_update_schema_is_fixed():
    assert [f.name for f in UPDATE_SCHEMA.fields][:2] == ["change_id", "extracted_at"]
