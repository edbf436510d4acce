"""Benchmark passages inside training documents, by containment search.

A short test item inside a long document has a tiny Jaccard similarity to the
document, so MinHash is applied to windows instead. Items are partitioned by
size, and for each size class the documents are read in windows of twice to
four times the item's size, overlapping so that every passage of that size
lies whole in one window. An item with a containment of 0.8 then has a Jaccard
similarity of at least 0.19 to a window, and at least one of 64 minima agrees
in all but one of a million cases. Whatever agrees is confirmed on the words
themselves. An item shorter than a shingle is one shingle of its own length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from carrinho.llm.batches import Words, mix, slices, words_of
from carrinho.llm.row_removal import FINGERPRINT, with_fingerprint, without_rows
from carrinho.session import materialize

_MINIMA = 64
_MULTIPLIERS = mix(np.arange(1, _MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_FLAGS = 1 << 16


def _shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all n-word shingles, first shingle of each text); texts of fewer words have none."""
    count = np.maximum(np.diff(words.rows) - n + 1, 0)
    rows = np.concatenate([[0], np.cumsum(count)])
    if len(words.hashes) < n:
        return np.zeros(0, np.uint64), rows
    total = np.zeros(len(words.hashes) - n + 1, np.uint64)
    for j in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words.hashes[j : len(words.hashes) - n + 1 + j]
    at = np.repeat(words.rows[:-1] - rows[:-1], count) + np.arange(rows[-1])
    return mix(total[at]), rows


class _Items:
    """Benchmark items with their shingles, and their minima by size class."""

    def __init__(self, texts: list[str], n: int):
        words = words_of(pa.array(texts, pa.string()), lower=True)
        hashes, rows = _shingles(words, n)
        self.shingles: list[dict[int, bytes]] = []
        #: Number of words: the hash of each item that has fewer than a shingle, and such items.
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        lengths = np.diff(words.rows)
        for k in sorted(set(lengths[lengths < n].tolist()) - {0}):
            whole, at = _shingles(words, k)
            for i in np.flatnonzero(lengths == k).tolist():
                self.short[k][int(whole[at[i]])].append(i)
        classes: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        for i in range(len(texts)):
            own = hashes[rows[i] : rows[i + 1]]
            w = [words.data[s:e].tobytes() for s, e in zip(words.starts[words.rows[i] : words.rows[i + 1]], words.ends[words.rows[i] : words.rows[i + 1]])]
            shingles = {h: b" " + b" ".join(w[j : j + n]) + b" " for j, h in enumerate(own.tolist())}
            self.shingles.append(shingles or {0: b" " + b" ".join(w) + b" "})
            if len(own):
                classes[len(own).bit_length()].append((i, (own[:, None] * _MULTIPLIERS).min(0)))
        #: Size class (items have fewer than 2**class shingles): for each of the minima, its sorted values and their items.
        self.classes = {}
        for c, members in sorted(classes.items()):
            ids, minima = np.array([i for i, _ in members]), np.stack([m for _, m in members])
            order = np.argsort(minima, axis=0, kind="stable")
            self.classes[c] = (np.take_along_axis(minima, order, 0), ids[order])

    def flags(self) -> dict[int, np.ndarray]:
        """Per size class and minimum, which low 16 bits its values have: a quick test before the search."""
        flags = {}
        for c, (minima, _) in self.classes.items():
            flags[c] = np.zeros((_MINIMA, _FLAGS), bool)
            flags[c][np.arange(_MINIMA), (minima & np.uint64(_FLAGS - 1)).astype(np.int64)] = True
        return flags


def _candidates(items: _Items, flags: dict[int, np.ndarray], hashes: np.ndarray) -> set[tuple[int, int, int]]:
    """(first shingle, end, item): windows that share a minimum with an item of their size class."""
    found = set()
    for k in range(_MINIMA):
        blocks, c = hashes * _MULTIPLIERS[k], 0
        for size, (minima, ids) in items.classes.items():
            while c < size:  # minima of blocks of 2**c shingles
                if len(blocks) % 2:
                    blocks = np.append(blocks, np.uint64(0xFFFFFFFFFFFFFFFF))
                blocks, c = np.minimum(blocks[0::2], blocks[1::2]), c + 1
            near = np.flatnonzero(flags[size][k][(blocks & np.uint64(_FLAGS - 1)).astype(np.int64)])
            low = np.searchsorted(minima[:, k], blocks[near], side="left")
            high = np.searchsorted(minima[:, k], blocks[near], side="right")
            for b, i, j in zip(near[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                # The block's minimum is that of one of the two windows it belongs to.
                found.update(((b - 1) << size, (b + 2) << size, item) for item in ids[i:j, k].tolist())
    return found


def _short_candidates(items: _Items, words: Words) -> set[tuple[int, int]]:
    """(text, item) where a text has the words of an item that is shorter than a shingle."""
    found = set()
    for k, wanted in items.short.items():
        hashes, rows = _shingles(words, k)
        at = np.flatnonzero(np.isin(hashes, np.fromiter(wanted, np.uint64, len(wanted))))
        texts = np.searchsorted(rows, at, side="right") - 1
        found.update((d, item) for d, h in zip(texts.tolist(), hashes[at].tolist()) for item in wanted[h])
    return found


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = 0.8,
    words: int = 5,
    items_per_pass: int = 5_000,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item of whose shingles it holds at least the share ``containment``.

    Returns the id, the item's id and ``containment``. Words are split at
    ASCII white space, with A-Z lower-cased. An item of fewer than ``words``
    words is found where its words follow one another. Null and empty texts and
    items are in no pair; repeated rows give repeated pairs. Benchmarks of any
    size are searched ``items_per_pass`` items at a time, one pass over the
    documents each, so the driver holds no more than those.
    """
    return _passages(docs.select(id, text), [id], benchmark, containment, words, items_per_pass, text, item_id, item_text)


def _passages(
    docs: DataFrame,
    keys: list[str],
    benchmark: DataFrame,
    containment: float = 0.8,
    words: int = 5,
    items_per_pass: int = 5_000,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The pairs of ``benchmark_passages`` with the columns ``keys`` of the documents."""
    schema = StructType(
        [*[docs.schema[k] for k in keys], StructField(item_id, benchmark.schema[item_id].dataType), StructField("containment", DoubleType())]
    )
    item_type = benchmark.select(item_id).limit(0).toArrow().schema.field(0).type
    passes = max(1, -(-benchmark.count() // items_per_pass))
    part = F.pmod(F.xxhash64(item_id, item_text), F.lit(passes))
    found = None
    for p in range(passes):
        some = benchmark.where(part == p).select(F.col(item_id).alias("i"), F.col(item_text).alias("t")).collect()
        names, items = [r["i"] for r in some], _Items([r["t"] or "" for r in some], words)

        def search(batches: Iterator[pa.RecordBatch], names=names, items=items) -> Iterator[pa.RecordBatch]:
            flags = items.flags()
            for batch in slices(batches, text):
                w = words_of(batch.column(text), lower=True)
                hashes, rows = _shingles(w, words)
                pairs = set()
                for start, end, item in _candidates(items, flags, hashes):
                    first = int(np.searchsorted(rows, max(start, 0), side="right")) - 1
                    last = int(np.searchsorted(rows, min(end, len(hashes)), side="left"))
                    pairs.update((d, item) for d in range(first, last))
                short = _short_candidates(items, w)
                out: list[tuple[int, int, float]] = []
                known, text_of = -1, b""
                for d, item in sorted(pairs | short):
                    wanted = items.shingles[item]
                    own = np.fromiter(wanted, np.uint64, len(wanted))
                    if (d, item) not in short and np.isin(own, hashes[rows[d] : rows[d + 1]]).sum() < containment * len(own):
                        continue
                    if known != d:
                        known, text_of = d, b" " + b" ".join(w.data[w.offsets[d] : w.offsets[d + 1]].tobytes().split()) + b" "
                    share = sum(s in text_of for s in wanted.values()) / len(wanted)
                    if share >= containment:
                        out.append((d, item, share))
                if out:
                    d, i, share = zip(*out)
                    yield pa.record_batch(
                        [*[batch.column(k).take(pa.array(d)) for k in keys], pa.array([names[x] for x in i], item_type), pa.array(share)],
                        names=schema.names,
                    )

        hits = docs.select(*keys, text).mapInArrow(search, schema)
        if passes > 1:
            hits = materialize(hits)
        found = hits if found is None else found.unionByName(hits)
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows that hold no benchmark passage, with all their columns, whether their ids are null or repeated."""
    return without_rows(docs, _passages(with_fingerprint(docs), ["doc_id", FINGERPRINT], benchmark))


def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, to keep test questions out of training data."""
    return benchmark_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
