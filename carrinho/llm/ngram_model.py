"""Logistic regression on hashed word and character n-grams of whole texts.

The model adds up one weight per word, per pair of neighbouring words and per
four neighbouring bytes, each divided by their number in the text, and a few
weights for shares such as that of repeated words. It is trained on a bounded
sample of labelled documents and calibrated on a part of the sample that
training did not see, so that its outputs are probabilities. The score of a
text depends on that text alone, to the last bit.
"""

from __future__ import annotations

import mmap
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, FloatType, IntegerType, StructField, StructType

from carrinho.llm.batches import Words, slices, words_of

_BITS = 17
_SHARES = 5  # numbers that _shares returns
_SIZE = 3 * (1 << _BITS) + _SHARES
SLICE_BYTES = 2 << 20
_UNIT = 2.0**-32  # weights are added up as whole numbers of this, so that neighbours leave no rounding errors


def _last_of_each(rows: np.ndarray) -> np.ndarray:
    """Places of the last element of each text that has any."""
    return rows[1:][np.diff(rows) > 0] - 1


def _features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """(weight numbers, first of each text) of the words, word pairs and byte quadruples of a batch."""
    shift = np.uint64(64 - _BITS)
    single = (words.hashes >> shift).astype(np.int32)
    follow = np.append(words.hashes[1:], np.uint64(0))[: len(words.hashes)]
    follow[_last_of_each(words.rows)] = 0
    double = ((words.hashes * np.uint64(3) + follow) * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int32)
    four, after, last = words.data.astype(np.uint32), words.data, _last_of_each(words.offsets)
    for shift in (8, 16, 24):  # spaces follow the end of a text
        after = np.append(after[1:], np.uint8(32))[: len(four)]
        after[last] = 32
        four |= after.astype(np.uint32) << np.uint32(shift)
    four = (four * np.uint32(0x9E3779B1) >> np.uint32(32 - _BITS)).astype(np.int32)
    return [(single, words.rows), (double + (1 << _BITS), words.rows), (four + (2 << _BITS), words.offsets)]


def _shares(words: Words) -> np.ndarray:
    """Per text: shares of repeated words, of words equal to the one before, of A-Z and of signs, and log of length."""
    data = words.data

    def per_text(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[words.offsets[1:]] - total[words.offsets[:-1]]

    size = np.maximum(np.diff(words.offsets), 1)
    count = np.diff(words.rows)
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.rows[:-1], words.rows[1:])], np.int64)
    same = np.append(words.hashes[1:] == words.hashes[:-1], False)[: len(words.hashes)]
    same[_last_of_each(words.rows)] = False
    again = np.concatenate([[0], np.cumsum(same)])
    again = (again[words.rows[1:]] - again[words.rows[:-1]]) / np.maximum(count, 1)
    upper = per_text((data >= 65) & (data <= 90)) / size
    signs = per_text((data > 32) & (data < 65) & ~((data >= 48) & (data <= 57)) | (data > 90) & (data < 97) | (data > 122) & (data < 127))
    return np.stack([1 - distinct / np.maximum(count, 1), again, upper, signs / size, np.log1p(count) / 10], 1).astype(np.float32)


@dataclass
class NgramModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float
    base_rate: float  # share of the label among the sample

    def log_odds(self, words: Words) -> np.ndarray:
        """Calibrated log-odds of the label for each text of a batch."""
        score = np.full(len(words.rows) - 1, self.bias)
        for share, weight in zip(_shares(words).T, self.weights[-_SHARES:]):
            score += share * weight
        units = np.rint(self.weights / _UNIT).astype(np.int64)
        for numbers, rows in _features(words):
            total = np.concatenate([[0], np.cumsum(units[numbers])])
            score += (total[rows[1:]] - total[rows[:-1]]) * _UNIT / np.maximum(np.diff(rows), 1)
        return self.slope * score + self.shift


def _sample_features(docs: DataFrame, text: str) -> DataFrame:
    """(label, counts, shares) of labelled documents; ``counts`` packs the weight numbers that occur and how often."""
    schema = StructType(
        [StructField("label", IntegerType()), StructField("counts", BinaryType()), StructField("shares", ArrayType(FloatType()))]
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES):
            words = words_of(batch.column(text))
            parts, packed = _features(words), []
            for i in range(batch.num_rows):
                found = [np.unique(n[r[i] : r[i + 1]], return_counts=True) for n, r in parts]
                numbers, counts = (np.concatenate(some) for some in zip(*found))  # ascending: each part has its own range
                packed.append(zlib.compress(np.concatenate([np.diff(numbers, prepend=0), counts]).astype("<u4").tobytes(), 1))
            shares = pa.array(list(_shares(words)), pa.list_(pa.float32()))
            yield pa.record_batch([batch.column("label"), pa.array(packed, pa.binary()), shares], names=schema.names)

    return docs.select("label", text).mapInArrow(features, schema)


def _unpacked(counts: pa.Buffer, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(weight numbers, values) of a document."""
    steps, counts = np.frombuffer(zlib.decompress(counts), "<u4").reshape(2, -1)
    numbers = np.cumsum(steps, dtype=np.int32)
    part = numbers >> _BITS
    values = counts / np.bincount(part, counts, 3)[part]
    return np.append(numbers, np.arange(_SIZE - _SHARES, _SIZE, dtype=np.int32)), np.append(values, shares).astype(np.float32)


def _unpacked_sample(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Weight numbers and values of each document: views of one memory map, which goes back to the system as a whole."""
    counts, shares = table.column("counts"), table.column("shares")
    ends = np.cumsum([len(zlib.decompress(c.as_buffer())) // 8 + _SHARES for c in counts], dtype=np.int64)
    if not len(ends):
        return [], []
    memory, size = mmap.mmap(-1, 8 * int(ends[-1])), int(ends[-1])
    numbers = np.split(np.frombuffer(memory, np.int32, size), ends[:-1])
    values = np.split(np.frombuffer(memory, np.float32, size, 4 * size), ends[:-1])
    for n, v, c, s in zip(numbers, values, counts, shares):
        n[:], v[:] = _unpacked(c.as_buffer(), s.values.to_numpy())
    return numbers, values


def _calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make scores log-odds: Newton steps on the logistic loss, lightly held to slope 1."""
    x, theta, held = np.stack([score, np.ones_like(score)], 1), np.array([1.0, 0.0]), np.array([1.0, 1e-3])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (p - label) + held * (theta - [1.0, 0.0])
        theta = theta - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(held), slope)
    return max(float(theta[0]), 1e-3), float(theta[1])


def train_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    sample_rows: int = 4_000,
    id: str = "doc_id",
    text: str = "text",
    epochs: int = 12,
) -> NgramModel:
    """Train on at most ``sample_rows`` labelled documents, those whose ids hash lowest.

    ``label`` is a 0/1 column of ``labels``; null labels and labels without a
    document are left out. Without any labelled document the model gives every
    text even odds.
    """
    rows = labels.where(F.col(label).isNotNull()).select(id, F.col(label).cast("int").alias("label"))
    some = rows.orderBy(F.xxhash64(id), id, "label").limit(sample_rows)
    table = _sample_features(docs.select(id, text).join(F.broadcast(some), id), text).toArrow()
    y = table.column("label").to_numpy().astype(float)
    numbers, values = _unpacked_sample(table)
    weights, bias = np.zeros(_SIZE, np.float32), 0.0
    if not len(y):
        return NgramModel(weights, 0.0, 1.0, 0.0, 0.5)
    # The order of rows depends on the cluster; training goes by content.
    order = sorted(range(len(y)), key=lambda i: (values[i].tobytes()[:64], numbers[i].tobytes()[:256]))
    order = np.random.default_rng(0).permutation(order)
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    seen, seen_bias = np.full(_SIZE, 1e-6, np.float32), 1e-6
    for _ in range(epochs):  # adaptive gradient steps, one document at a time
        for i in used:
            n, v = numbers[i], values[i]
            error = 1 / (1 + np.exp(-np.clip(weights[n] @ v + bias, -30, 30))) - y[i]
            step = v * np.float32(error)
            seen[n] += step * step
            weights[n] -= step / np.sqrt(seen[n])
            seen_bias += error * error
            bias -= error / seen_bias**0.5
    score = np.array([weights[numbers[i]] @ values[i] + bias for i in held])
    slope, shift = _calibrate(score, y[held]) if len(held) else (1.0, 0.0)
    rate = (y.sum() + 1) / (len(y) + 2)
    return NgramModel(weights, float(bias), slope, shift, float(rate))
