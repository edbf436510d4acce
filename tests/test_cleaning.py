"""Cleaning rules and the keyed tables on hand-written edge rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carrinho.functions.parse import strict_double, strict_timestamp
from carrinho.layout import CLEANED_COLUMN_NAMES, TABLE_SPECS
from carrinho.plans.etl import clean_sales, cleaning_audit, normalized_tables, rejected_rows, validate_feed_columns
from tests.feed_rows import feed_df, line

# Made-up rows that exercise each cleaning rule once.
EDGE_ROWS = [
    line("o1", "c1", 1, 1, "delivered", price="10.50"),
    line("o1", "c1", 1, 2, "delivered", price="10.50"),
    line("o1", "c1", 2, 1, "delivered", price="20.00", freight="2.00"),
    line("o1", "c1", 2, 2, "delivered", price="20.00", freight="2.00"),
    line("o2", "c2", 1, None, "shipped", ship="soon", price="0", freight="free"),
    line("o3", "c3", None, 1, "shipped", price="-5"),
    line("o4", "c4", 1, 1, "canceled"),
    line("o5", "c5", 1, 1, "Delivered"),
    line("o6", "c6", 1, 1, None),
    line(None, "c7", 1, 1, "delivered"),
    line("o8", None, 1, 1, "canceled"),
    line("o9", "c9", 1, 1, "delivered", ts="2018-01-02"),
    line("o10", "c10", 1, 1, "delivered", price="n/a"),
    line("o11", "c11", 1, 1, "delivered", price="NaN"),
]


@pytest.fixture()
def edge(spark):
    return feed_df(spark, EDGE_ROWS)


def test_audit_counts_add_up(edge):
    row = cleaning_audit(edge).first().asDict()
    assert row == {"input_rows": 14, "missing_required_rows": 5, "invalid_status_rows": 3, "output_rows": 6}


def test_clean_rows_and_columns(edge):
    cleaned = clean_sales(edge)
    assert cleaned.columns == CLEANED_COLUMN_NAMES
    got = {r.order_id: r for r in cleaned.collect()}
    assert sorted(got) == ["o1", "o2", "o3"]
    assert got["o2"].shipping_limit_date is None and got["o2"].freight_value is None
    assert got["o2"].sales_price == 0.0 and got["o3"].sales_price == -5.0
    assert got["o1"].order_date == dt.datetime(2018, 1, 2, 3, 4, 5)
    assert dict(cleaned.dtypes)["order_date"] == "timestamp_ntz"


def test_quarantine_is_the_complement(edge):
    rejected = rejected_rows(edge)
    reasons = {r.order_id: r.reject_reason for r in rejected.collect()}
    assert reasons == {
        "o4": "invalid_status",
        "o5": "invalid_status",
        "o6": "invalid_status",
        None: "missing_required",
        "o8": "missing_required",
        "o9": "missing_required",
        "o10": "missing_required",
        "o11": "missing_required",
    }
    assert rejected.count() + clean_sales(edge).count() == edge.count()


def test_table_sizes(edge):
    tables = normalized_tables(clean_sales(edge))
    counts = {name: df.count() for name, df in tables.items()}
    assert counts["orders"] == 3
    assert counts["order_items"] == 3
    assert counts["order_payments"] == 3
    for name in ["customers", "geolocation", "sellers", "products", "order_reviews"]:
        assert counts[name] == 0


def test_tables_have_unique_keys_from_input_rows(spark, small_dir):
    from carrinho.sources.files import read_table

    cleaned = clean_sales(read_table(spark, small_dir, "order_feed"))
    for spec in TABLE_SPECS:
        t = normalized_tables(cleaned)[spec.name]
        assert t.columns == list(spec.columns)
        assert t.count() == t.select(*spec.key).distinct().count()
        projected = cleaned.select(*[F.col(spec.source_of(c)).alias(c) for c in spec.columns])
        assert t.exceptAll(projected).count() == 0


def test_survivor_does_not_depend_on_partitioning(spark, small_dir):
    from carrinho.sources.files import read_table

    cleaned = clean_sales(read_table(spark, small_dir, "order_feed"))
    a = normalized_tables(cleaned)["customers"]
    b = normalized_tables(cleaned.repartition(7, "customer_city"))["customers"]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_column_fails_before_work(spark, edge):
    with pytest.raises(ValueError):
        validate_feed_columns(edge.drop("seller_city"))
    assert validate_feed_columns(edge.withColumn("extra", F.lit(1))).count() == 40


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2018-01-02 03:04:05", True),
        ("2018-02-30 03:04:05", False),
        ("2018-01-02T03:04:05", False),
        (" 2018-01-02 03:04:05", False),
        ("2018-01-02 03:04:05 ", False),
        ("2018-1-2 3:4:5", False),
        ("2018-01-02 24:00:00", False),
        ("2018-01-02 23:59:60", False),
        ("2018-01-02 03:04:05.5", False),
        ("", False),
        (None, False),
        ("2018-01-02 03:04:05\n", False),
    ],
)
def test_strict_timestamp(spark, text, ok):
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        v = spark.createDataFrame([(text,)], "s string").select(strict_timestamp("s").alias("t")).first().t
        assert (v is not None) == ok
    spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize(
    "text,value",
    [
        ("12.5", 12.5),
        (" 12.5 ", 12.5),
        ("-5.00", -5.0),
        ("+3", 3.0),
        ("1e3", 1000.0),
        (".5", 0.5),
        ("12,90", None),
        ("NaN", None),
        ("n/a", None),
        ("1.5d", None),
        ("1_000", None),
        ("Infinity", None),
        ("", None),
        (None, None),
    ],
)
def test_strict_double(spark, text, value):
    v = spark.createDataFrame([(text,)], "s string").select(strict_double("s").alias("d")).first().d
    assert v == value


def test_cleaning_is_the_same_with_ansi_off(spark, edge):
    want = sorted(clean_sales(edge).collect())
    audit = cleaning_audit(edge).first()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert sorted(clean_sales(edge).collect()) == want
        assert cleaning_audit(edge).first() == audit
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
