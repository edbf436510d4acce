"""Quality rules: text statistics with fixed limits, then a trained n-gram model with a fixed threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from carrinho.llm.batches import shingle_hashes, slices, words_of
from carrinho.llm.ngram_model import SLICE_BYTES, NgramModel, train_ngram_model

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_QUALITY = 0.25
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window found at least twice."""
    if len(hashes) <= REPEAT_WINDOW:
        return 0
    windows = shingle_hashes(hashes, REPEAT_WINDOW)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(hashes) + 1, np.int64)
    twice = np.union1d(order[1:][same], order[:-1][same])
    covered[twice] += 1
    covered[twice + REPEAT_WINDOW] -= 1
    return int((np.cumsum(covered) > 0).sum())


def apply_quality_rules(
    docs: DataFrame, model: NgramModel, min_quality: float = MIN_QUALITY, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Statistics and verdict for every whole text.

    Words are split at ASCII white space. Returns the id, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in eight-word windows found at least twice),
    ``base_failed`` (under 20 words, or over 30 % of the words repeat),
    ``kept`` (the base rules pass and ``quality`` reaches ``min_quality``) and
    ``quality`` (the model's probability). Null and empty texts have no
    words and fail; repeated rows are judged each.
    """
    schema = StructType(
        [docs.schema[id], *[StructField(c, LongType()) for c in _COUNTS]]
        + [StructField("base_failed", BooleanType()), StructField("kept", BooleanType()), StructField("quality", DoubleType())]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES):
            w = words_of(batch.column(text))

            def per_text(marks: np.ndarray, w=w) -> np.ndarray:
                total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
                return total[w.offsets[1:]] - total[w.offsets[:-1]]

            space = (w.data == 32) | ((w.data >= 9) & (w.data <= 13))
            words = np.diff(w.rows)
            lines = [_repeated_lines(w.data[a:b].tobytes()) for a, b in zip(w.offsets[:-1], w.offsets[1:])]
            repeats = np.array([_repeated_words(w.hashes[a:b]) for a, b in zip(w.rows[:-1], w.rows[1:])], np.int64)
            failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
            quality = 1 / (1 + np.exp(-np.clip(model.log_odds(w), -50, 50)))
            columns = [words, per_text(~space & ((w.data & 0xC0) != 0x80)), per_text(_SYMBOLS[w.data]), np.array(lines, np.int64), repeats]
            columns += [failed, ~failed & (quality >= min_quality), quality]
            yield pa.record_batch([batch.column(id), *map(pa.array, columns)], names=schema.names)

    return docs.select(id, text).mapInArrow(judge, schema)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict for the corpus, with the model trained on the labelled documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_ngram_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), "quality")
    return apply_quality_rules(docs, model)
