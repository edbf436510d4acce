"""Column helpers on odd inputs."""

import math

import pytest
from pyspark.sql import functions as F

from carrinho.functions.geo import haversine_km, in_country_box
from carrinho.functions.parse import zip_key
from carrinho.functions.text import fold_name, nfc, words


@pytest.mark.parametrize(
    "raw,key",
    [("01001", "01001"), ("1001", "01001"), (" 1001 ", "01001"), ("7", "00007"), ("123456", "123456"),
     ("12a", "12a"), ("", ""), (None, None)],
)
def test_zip_key(spark, raw, key):
    assert spark.createDataFrame([(raw,)], "z string").select(zip_key("z").alias("k")).first().k == key


def test_fold_name_ignores_case_accents_spacing_and_unicode_form(spark):
    spellings = ["São Paulo", "SAO PAULO", "sao  paulo ", "São Paulo", " são\tpaulo"]
    rows = spark.createDataFrame([(s,) for s in spellings], "c string").select(fold_name(F.col("c")).alias("f")).collect()
    assert {r.f for r in rows} == {"sao paulo"}
    assert spark.createDataFrame([(None,)], "c string").select(fold_name(F.col("c")).alias("f")).first().f is None


def test_words_split_on_everything_but_letters_marks_digits(spark):
    # Made-up review text with emoji, punctuation, a line break and decomposed accents.
    text = "N\u00e3o chegou!! 2 vezes \U0001f642\r\nprodu\u0301to   \u00f3timo,ok"
    got = spark.createDataFrame([(text,)], "t string").select(words(F.lower(nfc(F.col("t")))).alias("w")).first().w
    assert got == ["n\u00e3o", "chegou", "2", "vezes", "prod\u00fato", "\u00f3timo", "ok"]


def test_country_box_and_distance(spark):
    rows = [(-23.55, -46.63, True), (40.7, -74.0, False), (None, -46.0, False), (6.0, -33.0, True)]
    df = spark.createDataFrame(rows, "lat double, lng double, ok boolean")
    assert all(r.inside == r.ok for r in df.select(in_country_box(F.col("lat"), F.col("lng")).alias("inside"), "ok").collect())
    # Sao Paulo to Rio de Janeiro is about 360 km.
    d = spark.range(1).select(haversine_km(F.lit(-23.5505), F.lit(-46.6333), F.lit(-22.9068), F.lit(-43.1729)).alias("d")).first().d
    assert math.isclose(d, 361, rel_tol=0.02)
