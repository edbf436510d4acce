"""Document quality with hierarchical empirical Bayes over sites and their sections.

A text classifier gives the evidence of each document on its own. The site it
comes from, and the section of the site, say how good such documents usually
are. Each level's share of good documents is drawn towards the level above it,
the more so the fewer documents it has, by as much as the levels are seen to
vary. A document's quality is the section's odds times its own evidence; the
other documents alone make up those odds, so its evidence counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from carrinho.llm.batches import slices, words_of
from carrinho.llm.ngram_model import SLICE_BYTES, NgramModel, train_ngram_model
from carrinho.llm.row_removal import FINGERPRINT, with_fingerprint, without_rows
from carrinho.session import materialize

MIN_QUALITY = 0.2
_UNITS = 1 << 20  # probabilities are added up as whole numbers of millionths, in any order


def document_evidence(docs: DataFrame, model: NgramModel, keys: list[str], text: str = "text") -> DataFrame:
    """The columns ``keys`` of every document and ``evidence``: its log-likelihood ratio of good to poor."""
    schema = StructType([*[docs.schema[k] for k in keys], StructField("evidence", DoubleType())])
    prior = float(np.log(model.base_rate / (1 - model.base_rate)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES):
            evidence = model.log_odds(words_of(batch.column(text))) - prior
            yield pa.record_batch([*[batch.column(k) for k in keys], pa.array(evidence)], names=schema.names)

    return docs.select(*keys, text).mapInArrow(weigh, schema)


def _probability(log_odds):
    return 1 / (1 + F.exp(-log_odds))


def _weight(groups: DataFrame, above: str) -> float:
    """How many documents the level above counts for when a group's share of good ones is drawn towards it.

    Groups hold ``n`` documents with ``good`` expected good ones. The weight
    comes from the variance between groups that chance does not explain
    (method of moments), and lies between 1 and 10,000.
    """
    share, middle = F.col("good") / F.col("n"), F.col(above) * (1 - F.col(above))
    moments = groups.agg(
        F.sum(F.col("n") * (share - F.col(above)) ** 2).alias("spread"),
        F.sum(middle).alias("chance"),
        F.sum(F.col("n") * middle).alias("most"),
    )
    # spread = chance + variance ratio * (most - chance); weight = 1 / ratio - 1
    ratio = F.try_divide(F.col("spread") - F.col("chance"), F.col("most") - F.col("chance"))
    weight = F.coalesce(F.when(ratio > 1e-4, 1 / ratio - 1), F.lit(1e4))
    return moments.select(F.least(F.greatest(weight, F.lit(1.0)), F.lit(1e4)).alias("w")).first()["w"]


def _shrunk(good: Column, n: Column, weight: float, above: Column) -> Column:
    """A group's share of good documents, drawn towards that of the level above."""
    return (good + weight * above) / (n + weight)


def site_quality(
    docs: DataFrame,
    model: NgramModel,
    site: str = "source",
    section: str = "lang",
    min_quality: float = MIN_QUALITY,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Quality of every document from its text, its ``site`` and its ``section`` within the site.

    Returns the id, ``evidence`` (log-likelihood ratio of the text),
    ``site_share`` and ``section_share`` (good ones to expect among the other
    documents there),
    ``quality`` (the posterior probability) and ``kept`` (``quality`` reaches
    ``min_quality``). A null site or section is one of its own; a null text is
    judged as an empty one; repeated rows are judged each. An empty table
    gives no rows.
    """
    others = [c for c in (FINGERPRINT,) if c in docs.columns]
    evidence = document_evidence(docs, model, list(dict.fromkeys([id, site, section, *others])), text)
    prior = float(np.log(model.base_rate / (1 - model.base_rate)))
    chance = F.round(_probability(F.col("evidence") + prior) * _UNITS).cast("long")
    rows = materialize(
        evidence.select(
            F.col(id).alias("_id"),
            *others,
            F.xxhash64(site).alias("_site"),
            F.xxhash64(site, section).alias("_section"),
            "evidence",
            chance.alias("own"),
        )
    )
    counts = [F.count("*").alias("n"), (F.sum("own") / _UNITS).alias("good")]
    sections = materialize(rows.groupBy("_site", "_section").agg(*counts))
    total = sections.agg(F.sum("n"), F.sum("good")).first()
    # Half a document on either side keeps the share off 0 and 1.
    everywhere = F.lit(((total[1] or 0) + 0.5) / ((total[0] or 0) + 1))
    sites = sections.groupBy("_site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    site_weight = _weight(sites.select(F.col("site_n").alias("n"), F.col("site_good").alias("good"), everywhere.alias("above")), "above")
    sections = sections.join(sites, "_site").withColumn(
        "above", _shrunk(F.col("site_good"), F.col("site_n"), site_weight, everywhere)
    )
    section_weight = _weight(sections, "above")
    own = F.col("own") / _UNITS
    site_share = _shrunk(F.col("site_good") - own, F.col("site_n") - 1, site_weight, everywhere)
    section_share = _shrunk(F.col("good") - own, F.col("n") - 1, section_weight, F.col("site_share"))
    odds = F.col("evidence") + F.log(F.col("section_share") / (1 - F.col("section_share")))
    return (
        rows.join(sections.drop("_site", "above"), "_section")
        .withColumn("site_share", site_share)
        .withColumn("section_share", section_share)
        .select(F.col("_id").alias(id), *others, "evidence", "site_share", "section_share", _probability(odds).alias("quality"))
        .withColumn("kept", F.col("quality") >= min_quality)
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows whose quality suffices, with all their columns. Rows with a null or repeated id are judged each."""
    judged = site_quality(with_fingerprint(docs), train_ngram_model(docs, labels, "quality"))
    return without_rows(docs, judged.where("not kept"))


def site_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the corpus by text, source and language, with the classifier trained on the labelled documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return site_quality(docs, train_ngram_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), "quality"))
