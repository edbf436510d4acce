"""Training sequences of a fixed window, packed with little padding.

Documents are tokenized and cut into full windows and one remainder each.
Only the histogram of remainder lengths, at most one count per length, goes
to the driver. There, non-negative least squares finds how often to repeat
each short combination of lengths that fills a window; the counts are
rounded, and what they leave over is packed greedily. Spark then gives the
k-th piece of a length the k-th place that the plan has for that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from carrinho.llm.batches import slices
from carrinho.llm.encoding import TextEncoder, tokenizer_path, with_end_ids
from carrinho.llm.numbering import number_within
from carrinho.session import materialize, new_work_dir

_SLACK = 256  # a combination may leave 1/256 of the window empty
_FREQUENT = 24  # lengths tried as the middle one of three
_STEPS = 200


def token_pieces(
    docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize whole texts, append ``end_id`` and cut each document every ``window`` ids.

    Returns per piece the id, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit) and ``doc_tokens``. A
    null or empty text is a document of its end id alone.
    """
    schema = StructType(
        [docs.schema[id], *[StructField(c, LongType()) for c in ("start", "length")]]
        + [StructField("ids", BinaryType()), StructField("doc_tokens", LongType())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for batch in slices(batches, text):
            ids, offsets = with_end_ids(*encoder.ids(batch.column(text)), end_id)
            lengths = np.diff(offsets)
            pieces = -(-lengths // window)
            row = np.repeat(np.arange(len(lengths)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            at = (offsets[row] + start) * 4
            ends = np.append(at, len(ids) * 4)
            yield pa.record_batch(
                [
                    batch.column(id).take(pa.array(row)),
                    pa.array(start),
                    pa.array(np.diff(ends) // 4),
                    pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))]
                    ).cast(pa.binary()),
                    pa.array(lengths[row]),
                ],
                names=schema.names,
            )

    return docs.select(id, text).mapInArrow(cut, schema)


def _combinations(lengths: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Rows of one to three indexes into ``lengths`` (-1: none) whose sum is the window or just below it."""
    slack = window // _SLACK
    none = np.full(len(lengths), -1)
    index = np.arange(len(lengths))
    found = [np.stack([index, none, none], 1)[lengths >= window - slack]]
    frequent = np.argsort(-counts, kind="stable")[:_FREQUENT]
    for second in (-1, *frequent):
        gap = window - lengths - (lengths[second] if second >= 0 else 0)
        last = np.searchsorted(lengths, gap, side="right") - 1
        for third in (last, last - 1):
            fits = (gap > 0) & (third >= 0)
            fits[fits] &= lengths[third[fits]] >= gap[fits] - slack
            found.append(np.stack([index, np.full(len(index), second), third], 1)[fits])
    return np.unique(np.sort(np.concatenate(found), 1), axis=0)


def _repeats(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares, by multiplicative steps: how often each combination makes the counts come out."""
    used = combinations >= 0
    where = np.where(used, combinations, 0)
    x = np.full(len(combinations), counts.sum() / max(1, used.sum()))
    goal = (counts[where] * used).sum(1)
    for _ in range(_STEPS):
        made = np.bincount(where[used], np.broadcast_to(x[:, None], where.shape)[used], len(counts))
        x *= goal / np.maximum((made[where] * used).sum(1), 1e-12)
    return x


def sequence_plan(histogram: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length in sequences of at most ``window``.

    Rows are (length, first, count, sequence, each, offset): pieces number
    ``first`` to ``first + count - 1`` of that length go to the sequences from
    ``sequence`` on, ``each`` of them side by side in every sequence, from
    ``offset`` on. There are at most a few rows per length, whatever the counts.
    """
    lengths = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[n] for n in lengths], np.int64)
    taken = np.zeros_like(left)
    plan: list[tuple[int, int, int, int, int, int]] = []
    sequence = 0

    def lay(parts: dict[int, int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for i, each in parts.items():
            plan.append((int(lengths[i]), int(taken[i]), times * each, sequence, each, offset))
            taken[i] += times * each
            left[i] -= times * each
            offset += int(lengths[i]) * each
        sequence += times

    def parts_of(row: np.ndarray) -> dict[int, int]:
        parts: dict[int, int] = {}
        for i in row[row >= 0].tolist():
            parts[i] = parts.get(i, 0) + 1
        return parts

    if len(lengths):
        combinations = _combinations(lengths, left, window)
        if len(combinations):
            repeats = _repeats(combinations, left.astype(float))
            for k in np.argsort(-repeats, kind="stable"):
                if repeats[k] < 0.5:
                    break
                parts = parts_of(combinations[k])
                times = min(round(repeats[k]), *(int(left[i]) // each for i, each in parts.items()))
                if times:
                    lay(parts, times)
    while left.any():  # the longest piece left, then again and again the longest that fits
        parts, gap, spare = {}, window, left.copy()
        while gap:
            fits = np.flatnonzero(spare[: np.searchsorted(lengths, gap, side="right")])
            if not len(fits):
                break
            i = int(fits[-1])
            each = min(int(spare[i]), gap // int(lengths[i]))
            parts[i] = each
            spare[i] -= each
            gap -= each * int(lengths[i])
        lay(parts, min(int(left[i]) // each for i, each in parts.items()))
    return plan


def pack_pieces(pieces: DataFrame, window: int = 4096, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` (from 0, without gaps) and ``offset`` (place in the sequence) to pieces with a ``length``.

    Lengths run from 1 to ``window``; pieces of no length or a null one raise.
    ``order`` names the columns that tell pieces apart. The plan is broadcast:
    its size is bound by the window, not by the number of pieces. Read from a
    written or checkpointed table.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(n is None or not 0 < n <= window for n in histogram):
        raise ValueError(f"lengths must lie between 1 and {window}")
    plan = pieces.sparkSession.createDataFrame(
        sequence_plan(histogram, window) or [(0,) * 6],
        "length long, _first long, _count long, _sequence long, _each long, _offset long",
    )
    ranked = number_within(pieces, "length", list(order), "_rank", sum(histogram.values()))
    past = F.col("_rank") - F.col("_first")
    return (
        ranked.join(F.broadcast(plan), "length")
        .where((past >= 0) & (past < F.col("_count")))
        .withColumn("sequence_id", F.expr("_sequence + (_rank - _first) div _each"))
        .withColumn("offset", F.expr("_offset + (_rank - _first) % _each * length"))
        .drop("_rank", "_first", "_count", "_sequence", "_each", "_offset")
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence in order, from packed pieces that still carry their ``ids``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(pieces.alias("_pieces")).select(
        "sequence_id",
        F.expr("aggregate(_pieces, X'', (a, p) -> concat(a, p.ids))").alias("ids"),
        F.transform("_pieces", lambda p: p["length"]).alias("lengths"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenize and pack all documents: one row per piece with its ids, sequence and offset.

    ``packed_sequences`` joins the pieces of each sequence.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "pieces")  # Parquet, so that counting lengths does not read the ids
    token_pieces(docs, tokenizer, window, end_id).write.parquet(folder)
    return pack_pieces(spark.read.parquet(folder), window, ("doc_id", "start", "ids")).select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    spans = token_pieces(docs, tokenizer_path("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").cast("long").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(materialize(spans), order=("doc_id", "start", "ids_crc32")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
