"""Exact token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carrinho.llm.batches import slices, texts_of
from carrinho.llm.encoding import TextEncoder, tokenizer_path


def count_tokens(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every text, without begin or end tokens.

    Each step of a task encodes about the same number of bytes, whatever the
    lengths of the texts, and only lengths leave the task. A null text counts
    as empty; repeated rows are counted each.
    """
    schema = StructType([docs.schema[id], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for batch in slices(batches, text):
            texts = batch.column(text)
            _, offsets = texts_of(texts)
            columns = [batch.column(id), pa.array(np.diff(offsets)), pa.array(encoder.lengths(texts))]
            yield pa.record_batch(columns, names=schema.names)

    return docs.select(id, text).mapInArrow(count, schema)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
