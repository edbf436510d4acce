"""Review reports: scores per category, answer times, comment words.

"Reviews" resolve the cleaned feed per review_id to each column's smallest
non-null value (one partially aggregated shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrinho.functions.text import nfc, words
from carrinho.operators.dedupe import smallest_per_key
from carrinho.plans.etl import CLEAN_SALES_SQL, clean_sales
from carrinho.plans.sales import SALES_LINES_SQL, sales_lines
from carrinho.sources.files import read_table

REVIEW_COLUMNS = [
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
]


def resolved_reviews(cleaned: DataFrame) -> DataFrame:
    """One row per non-null review_id; each column its smallest non-null value."""
    return smallest_per_key(cleaned, ["review_id"], REVIEW_COLUMNS)


def review_score_by_category(cleaned: DataFrame) -> DataFrame:
    """Per English category: reviews touching it, average score and share of 1-2 scores.

    A review reaches the categories of the lines of every order it appears
    on, counting once per category.
    """
    reviews = resolved_reviews(cleaned).where(F.col("review_score").isNotNull()).select("review_id", "review_score")
    review_orders = (
        cleaned.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
        .select("review_id", "order_id")
        .distinct()
    )
    order_categories = (
        sales_lines(cleaned)
        .where(F.col("product_category_name_english").isNotNull())
        .select("order_id", "product_category_name_english")
        .distinct()
    )
    pairs = (
        review_orders.join(order_categories, "order_id")
        .select("review_id", "product_category_name_english")
        .distinct()
        .join(reviews, "review_id")
    )
    return pairs.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        (F.count_if(F.col("review_score") <= 2) / F.count(F.lit(1))).alias("low_share"),
    )


def review_response_time(cleaned: DataFrame) -> DataFrame:
    """Per review score: reviews, answered reviews and mean hours from creation to answer."""
    r = resolved_reviews(cleaned).where(F.col("review_score").isNotNull())
    answered = F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    hours = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.col("review_answer_timestamp")) / F.lit(
        3_600_000_000.0
    )
    return r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(answered).alias("answered"),
        F.avg(F.when(answered, hours)).alias("avg_response_hours"),
    )


def review_word_counts(cleaned: DataFrame) -> DataFrame:
    """Per (score, word): occurrences across comment messages and messages containing it.

    Text is composed (NFC) and lower-cased; words are runs of letters,
    marks and digits. Long messages are processed whole.
    """
    r = resolved_reviews(cleaned).where(F.col("review_comment_message").isNotNull() & F.col("review_score").isNotNull())
    tokens = r.select("review_id", "review_score", F.explode(words(F.lower(nfc(F.col("review_comment_message"))))).alias("word"))
    per_review = tokens.groupBy("review_score", "word", "review_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_review.groupBy("review_score", "word").agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("reviews")
    )


def review_words(cleaned: DataFrame) -> DataFrame:
    """(review_id, review_score, word) once per word present in a resolved review's message."""
    r = resolved_reviews(cleaned).where(F.col("review_comment_message").isNotNull() & F.col("review_score").isNotNull())
    tokens = r.select(
        "review_id", "review_score", F.explode(words(F.lower(nfc(F.col("review_comment_message"))))).alias("word")
    )
    return tokens.distinct()


def review_sentiment_by_word(cleaned: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Per word used in at least ``min_reviews`` scored review messages: how often it comes with a poor score.

    reviews: messages containing the word; low_share: share of them scored
    1 or 2; avg_score; lift: low_share over the share of poor scores among
    all scored messages, so words above 1 lean towards complaints.
    """
    per_word = review_words(cleaned).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.count_if(F.col("review_score") <= 2) / F.count(F.lit(1))).alias("low_share"),
        F.avg("review_score").alias("avg_score"),
    )
    scored = resolved_reviews(cleaned).where(
        F.col("review_comment_message").isNotNull() & F.col("review_score").isNotNull()
    )
    base = scored.agg(F.try_divide(F.count_if(F.col("review_score") <= 2), F.count(F.lit(1))).alias("b")).first()["b"]
    lift = F.col("low_share") / F.lit(base) if base else F.lit(None).cast("double")
    return per_word.where(F.col("reviews") >= min_reviews).withColumn("lift", lift)


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables.
# ---------------------------------------------------------------------------


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(read_table(spark, data_dir, "order_feed"))


def review_score_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_score_by_category(_cleaned(spark, data_dir))


def review_response_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_response_time(_cleaned(spark, data_dir))


def review_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_word_counts(_cleaned(spark, data_dir))


def review_sentiment_by_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_sentiment_by_word(_cleaned(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_REVIEWS_CTE = f"""clean_sales AS ({CLEAN_SALES_SQL}),
reviews AS (SELECT review_id, {", ".join(f"min({c}) AS {c}" for c in REVIEW_COLUMNS)}
            FROM clean_sales WHERE review_id IS NOT NULL GROUP BY review_id)"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""
WITH {_REVIEWS_CTE}, lines AS ({SALES_LINES_SQL}),
pairs AS (SELECT DISTINCT ro.review_id, l.product_category_name_english
          FROM (SELECT DISTINCT review_id, order_id FROM clean_sales
                WHERE review_id IS NOT NULL AND order_id IS NOT NULL) ro
          JOIN lines l ON l.order_id = ro.order_id
          WHERE l.product_category_name_english IS NOT NULL)
SELECT p.product_category_name_english, count(*) AS reviews, avg(r.review_score) AS avg_score,
       count(*) FILTER (WHERE r.review_score <= 2) / count(*) AS low_share
FROM pairs p JOIN reviews r USING (review_id)
WHERE r.review_score IS NOT NULL
GROUP BY 1
"""

REVIEW_RESPONSE_TIME_SQL = f"""
WITH {_REVIEWS_CTE}
SELECT review_score, count(*) AS reviews,
       count(*) FILTER (WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL) AS answered,
       avg((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0)
         AS avg_response_hours
FROM reviews WHERE review_score IS NOT NULL GROUP BY review_score
"""

REVIEW_WORD_COUNTS_SQL = f"""
WITH {_REVIEWS_CTE},
w AS (SELECT review_id, review_score,
             unnest(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS word
      FROM reviews WHERE review_comment_message IS NOT NULL AND review_score IS NOT NULL)
SELECT review_score, word, count(*) AS occurrences, count(DISTINCT review_id) AS reviews
FROM w GROUP BY 1, 2
"""

REVIEW_SENTIMENT_BY_WORD_SQL = f"""
WITH {_REVIEWS_CTE},
s AS (SELECT review_id, review_score, review_comment_message FROM reviews
      WHERE review_comment_message IS NOT NULL AND review_score IS NOT NULL),
w AS (SELECT DISTINCT review_id, review_score,
             unnest(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS word
      FROM s),
b AS (SELECT count(*) FILTER (WHERE review_score <= 2) / count(*) AS b FROM s)
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE review_score <= 2) / count(*) AS low_share,
       avg(review_score) AS avg_score,
       (count(*) FILTER (WHERE review_score <= 2) / count(*)) / b.b AS lift
FROM w, b GROUP BY word, b.b HAVING count(*) >= 5
"""
