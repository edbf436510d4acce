"""Arrow batches of texts: size-bounded slices and vectorised words.

A word is a run of characters other than ASCII white space (space and
0x09-0x0D), which in UTF-8 is a run of bytes other than those. Words, their
64-bit hashes and their places are computed with array operations over the
bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; nulls are empty texts. Row i is bytes[offsets[i]:offsets[i + 1]]."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of text; one longer text is a slice of its own."""
    for batch in batches:
        _, offsets = texts_of(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all bits of the input."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_BLOCK + 4096, 1 << (n - 1).bit_length() if n > 1 else 1)
    if size not in _powers:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers.clear()
        _powers[size] = tuple(tables)
    return _powers[size]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


@dataclass
class Words:
    """Words of a batch of texts. Row i holds words rows[i] to rows[i + 1]."""

    data: np.ndarray  # bytes of all texts, lower-cased if asked for
    offsets: np.ndarray  # of the texts in data
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """Split the texts of a column into words; ``lower`` turns A-Z into a-z first."""
    data, offsets = texts_of(column)
    if lower:
        data = data | (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
    space = is_space(data)
    inside = ~space
    begins = inside.copy()
    begins[1:] &= space[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= space[1:]
    last = edges[edges > 0] - 1
    stops[last] = inside[last]
    ends = np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # blocks of whole words keep the 64-bit temporaries small
        to = max(int(np.searchsorted(ends, starts[at] + _BLOCK, side="right")), at + 1)
        low, high = starts[at], ends[to - 1]
        power, inverse = _power_tables(int(high - low) + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=total[1:])
        hashes[at:to] = (total[ends[at:to] - low] - total[starts[at:to] - low]) * inverse[starts[at:to] - low]
        at = to
    return Words(data, offsets, starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-word shingles of one text, repeats included; of fewer words, the whole sequence as one."""
    n = min(n, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for j in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[j : len(words) - n + 1 + j]
    return mix(total + np.uint64(n))
