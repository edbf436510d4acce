"""Readers and writers: save modes, object-store paths, CSV round trips, table sinks."""

import csv
import datetime
import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrinho.layout import FEED_SCHEMA
from carrinho.sources.files import (
    object_store_uri,
    scan_csv_inferred,
    scan_csv_text,
    scan_csv_with_schema,
    scan_files,
    sink_files,
    sink_parquet_tables,
    write_csv_for_exchange,
)
from tests.feed_rows import feed_df, line


def test_object_store_uri():
    assert object_store_uri("s3://bucket/a/s3://b") == "s3a://bucket/a/s3://b"
    assert object_store_uri("s3a://bucket/x") == "s3a://bucket/x"
    assert object_store_uri("/local/s3://x") == "/local/s3://x"


def test_save_modes(spark, scratch):
    df = spark.range(5)
    path = f"{scratch}/t"
    sink_files(df, path, mode="append")
    sink_files(df, path, mode="append")
    assert scan_files(spark, path).count() == 10
    sink_files(df, path, mode="overwrite")
    sink_files(df, path, mode="overwrite")
    assert scan_files(spark, path).count() == 5
    with pytest.raises(Exception):
        sink_files(spark.range(3), path, mode="error")
    sink_files(spark.range(3), path, mode="ignore")
    assert scan_files(spark, path).count() == 5
    with pytest.raises(ValueError):
        sink_files(df, path, mode="merge")


def test_table_sink_replaces_only_named_tables(spark, scratch):
    sink_parquet_tables({"a": spark.range(3), "b": spark.range(4)}, scratch)
    sink_parquet_tables({"a": spark.range(2)}, scratch)
    assert spark.read.parquet(f"{scratch}/a").count() == 2
    assert spark.read.parquet(f"{scratch}/b").count() == 4


def test_csv_round_trip_keeps_text_intact(spark, scratch):
    # Made-up review text with the characters that break naive CSV handling.
    tricky = [
        line("o1", "c1", 1, 1, "delivered", review_comment_message='say "hi", ok\r\nsecond line 🙂',
             customer_zip_code_prefix="01001", customer_city=" são paulo "),
        line("o2", "c2", 2, 1, "shipped", review_comment_message="a\nb,c", payment_value=0.1 + 0.2),
        line("o3", None, None, None, None, review_comment_message=None),
    ]
    df = feed_df(spark, tricky)
    write_csv_for_exchange(df, f"{scratch}/csv")
    back = scan_csv_with_schema(spark, f"{scratch}/csv", FEED_SCHEMA)
    assert back.schema == FEED_SCHEMA
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_reader_binds_by_header_name(spark, scratch):
    df = feed_df(spark, [line("o1", "c1", 1, 1, "delivered")])
    shuffled = df.select(*reversed(df.columns)).withColumn("extra", F.lit("x"))
    write_csv_for_exchange(shuffled, f"{scratch}/csv")
    back = scan_csv_with_schema(spark, f"{scratch}/csv", FEED_SCHEMA)
    assert back.first().asDict() == df.first().asDict()
    with pytest.raises(ValueError):
        write_csv_for_exchange(df.drop("price"), f"{scratch}/csv2")
        scan_csv_with_schema(spark, f"{scratch}/csv2", FEED_SCHEMA)


def test_csv_files_with_other_column_orders_are_bound_by_name(spark, scratch):
    for n, text in enumerate(['a,b\n1,x\n,"y\n2"\n', '\ufeffb,extra,"a"\r\nz,e,3\r\n\r\n', "a,b\n4,w", "b\nalone\n"]):
        Path(f"{scratch}/{n}.csv").write_text(text, newline="")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    rows = scan_csv_with_schema(spark, scratch, schema).collect()
    assert Counter(map(tuple, rows)) == Counter([(1, "x"), (None, "y\n2"), (3, "z"), (4, "w"), (None, "alone")])


@pytest.fixture()
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_one_csv_file_is_read_by_many_tasks(spark, scratch, small_splits):
    rng = random.Random(3)
    parts = ["a", "é", " ", ",", '"', "\n", "\r\n", '\n"\n', "word"]
    rows = [[str(i), "".join(rng.choice(parts) for _ in range(rng.randrange(40))), rng.choice(["", "x"])] for i in range(2_000)]
    with open(f"{scratch}/one.csv", "w", newline="") as f:
        csv.writer(f, lineterminator="\r\n").writerows([["id", "text", "more"], *rows])
    read = scan_csv_text(spark, f"{scratch}/one.csv")
    assert read.rdd.getNumPartitions() > 20
    assert sorted(map(tuple, read.collect())) == sorted((i, t or None, m or None) for i, t, m in rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    with pytest.raises(Exception, match="split otherwise"):
        read.select("*").collect()
    Path(f"{scratch}/long.csv").write_text('id,text\n1,"' + "long\n" * 3_000 + '"\n')
    with pytest.raises(ValueError, match="longer than a split"):
        scan_csv_text(spark, f"{scratch}/long.csv")


def test_inferred_types_and_values(spark, scratch):
    text = """id,zip,big,price,at,flag,note,padded,nothing
1,01001,5000000000,1.5,2024-01-02 03:04:05,true,"said ""hi"",\nthen left", 7,
2,02002,1,2,2024-01-03 00:00:00,FALSE,,8,
-3,,,,,,plain,9,
"""
    Path(f"{scratch}/in.csv").write_text(text)
    read = scan_csv_inferred(spark, f"{scratch}/in.csv")
    kinds = ["int", "int", "bigint", "double", "timestamp_ntz", "boolean", "string", "string", "string"]
    assert [kind for _, kind in read.dtypes] == kinds
    at = datetime.datetime
    assert sorted(map(tuple, read.collect()), key=lambda r: r[0]) == [
        (-3, None, None, None, None, None, "plain", "9", None),
        (1, 1001, 5_000_000_000, 1.5, at(2024, 1, 2, 3, 4, 5), True, 'said "hi",\nthen left', " 7", None),
        (2, 2002, 1, 2.0, at(2024, 1, 3), False, None, "8", None),
    ]


def test_values_that_only_some_types_take(spark, scratch):
    # Made-up values at the edges of what casts accept; every column holds one value.
    values = {
        "\t12\x7f": "int", "+7": "int", "2147483648": "bigint", "-000000000000000000000001": "int", "12345678901234567890": "double",
        "1e3": "double", "-.5d": "double", "0x1p3": "double", "+Infinity": "double", "nan": "double", "1.2.3": "string",
        "\x01Yes": "boolean", "n": "boolean", "2024-02-30": "string", "1f0a": "string", "١٢": "string",
    }
    with open(f"{scratch}/in.csv", "w", newline="") as f:
        csv.writer(f).writerows([[f"c{i}" for i in range(len(values))], list(values)])
    read = scan_csv_inferred(spark, f"{scratch}/in.csv")
    assert dict(zip(values, (kind for _, kind in read.dtypes))) == values


def test_types_are_inferred_by_all_rows(spark, scratch):
    rows = [f"{i},{i}," for i in range(5_000)] + ["x,7000000000,2.5"]
    Path(f"{scratch}/in.csv").write_text("\n".join(["a,b,c", *rows]) + "\n")
    assert [kind for _, kind in scan_csv_inferred(spark, f"{scratch}/in.csv").dtypes] == ["string", "bigint", "double"]


def test_inference_is_fast_on_text_columns(spark, scratch):
    line = ",".join(f"{i:x}word" for i in range(40))
    Path(f"{scratch}/in.csv").write_text(f"{','.join(f'c{i}' for i in range(40))}\n" + f"{line}\n" * 40_000)
    began = time.monotonic()
    assert {kind for _, kind in scan_csv_inferred(spark, f"{scratch}/in.csv").dtypes} == {"string"}
    assert time.monotonic() - began < 25
