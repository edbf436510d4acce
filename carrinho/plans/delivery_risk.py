"""How likely each order still on its way is to arrive late, learned from past deliveries."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrinho.plans.etl import clean_sales
from carrinho.plans.orders import resolved_orders
from carrinho.session import materialize
from carrinho.sources.files import read_table

# Day counts beyond this say nothing more about a parcel, and stray dates lie far beyond it.
MAX_DAYS = 90.0


def _days(start: str, end: str) -> Column:
    days = F.timestamp_diff("SECOND", F.col(start), F.col(end)) / F.lit(86_400.0)
    return F.greatest(F.lit(-MAX_DAYS), F.least(F.lit(MAX_DAYS), days))


def delivery_examples(cleaned: DataFrame) -> DataFrame:
    """Orders with what is known while they travel, and whether they came late.

    ``late`` is 1 or 0 for delivered orders with both dates, and NULL for
    shipped orders without a delivery date, which are to be scored. Others
    are left out.
    """
    orders = resolved_orders(cleaned)
    arrived, expected = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    learn = (F.col("status") == "delivered") & arrived.isNotNull() & expected.isNotNull()
    score = (F.col("status") == "shipped") & arrived.isNull()
    return orders.where(learn | score).select(
        "order_id",
        F.when(learn, (arrived > expected).cast("double")).alias("late"),
        _days("order_date", "order_delivered_carrier_date").alias("handover_days"),
        _days("order_delivered_carrier_date", "order_estimated_delivery_date").alias("days_left"),
        _days("order_date", "order_estimated_delivery_date").alias("promised_days"),
    )


def late_delivery_risk(cleaned: DataFrame) -> DataFrame:
    """(order_id, late_probability) for every shipped order without a delivery date.

    A logistic regression over the days the seller took to hand over, the
    days then left until the promised date and the days promised at purchase.
    An unknown value counts as the average one and is marked as unknown. The
    probability is NULL when past deliveries hold no late or no punctual order.
    """
    examples = materialize(delivery_examples(cleaned))  # read by the averages, the fit and the scoring
    known = ["handover_days", "days_left", "promised_days"]
    seen = examples.where(F.col("late").isNotNull()).agg(
        F.min("late").alias("lo"), F.max("late").alias("hi"), *[F.avg(c).alias(c) for c in known]
    ).first()
    waiting = examples.where(F.col("late").isNull())
    if seen["lo"] is None or seen["lo"] == seen["hi"]:
        return waiting.select("order_id", F.lit(None).cast("double").alias("late_probability"))
    filled = {c: F.coalesce(F.col(c), F.lit(seen[c] or 0.0)) for c in known}
    missing = {f"{c}_missing": F.col(c).isNull().cast("double") for c in known}
    inputs = {**filled, **missing}
    past = examples.where(F.col("late").isNotNull()).select("late", *[v.alias(c) for c, v in inputs.items()])
    features = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(past)
    model = LogisticRegression(labelCol="late", regParam=1e-3, maxIter=50).fit(features)
    # The fitted weights as a plain expression: scoring stays in generated code.
    score = F.lit(model.intercept)
    for weight, value in zip(model.coefficients.toArray().tolist(), inputs.values()):
        score = score + F.lit(weight) * value
    return waiting.select("order_id", (1 / (1 + F.exp(-score))).alias("late_probability"))


def late_delivery_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_delivery_risk(clean_sales(read_table(spark, data_dir, "order_feed")))
