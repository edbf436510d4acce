"""Whole texts to token ids with the tokenizers library, each distinct word encoded once.

A text is cut before every ASCII white-space character that follows a
character other than white space, and before a full stop or comma that
follows an ASCII letter or digit. Byte-level and word-level BPE tokenizers
never build a token across such a place, so the ids of the pieces, one after
the other, are the ids of the text, and a piece that repeats needs encoding
only once. Texts with other Unicode white space, for which that does not
hold, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from carrinho.llm.batches import is_space, texts_of

_OTHER_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_KNOWN_PIECES = 1_000_000
_TOGETHER = 4096
_JOINED = 64
_SPACE = " \t\n\v\f\r"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes columns of texts; remembers the pieces seen so far, up to a fixed number."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        splitter = self._tokenizer.pre_tokenizer
        if type(self._tokenizer.model).__name__ != "BPE" or splitter is None or b'"ByteLevel"' not in bytes(splitter.__getstate__()):
            raise ValueError(f"{path}: only byte-pair tokenizers that split texts into words of bytes are supported")
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        if any(re.search(r"[\s.,]", content) for content in added):
            raise ValueError(f"{path}: added tokens with white space, full stops or commas are not supported")
        self._added = [content.encode() for content in added]
        normalizer = self._tokenizer.normalizer
        steps = json.loads(normalizer.__getstate__()) if normalizer is not None else {}
        steps = steps.get("normalizers", [steps])
        self._lowers = any(s.get("type") == "Lowercase" for s in steps)
        self._one_space = any(
            s.get("type") == "Replace" and s["pattern"] == {"Regex": r"\s+"} and s["content"] == " " for s in steps
        )
        self._sizes = self._token_sizes()
        self._forget()

    def _token_sizes(self) -> np.ndarray | None:
        """Bytes of text that each token stands for; none if the tokenizer changes or drops any part of a text."""
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = self._tokenizer
        splitter = json.loads(tokenizer.pre_tokenizer.__getstate__())
        added = tokenizer.get_added_tokens_decoder()
        names = tokenizer.get_vocab(with_added_tokens=True)
        if (
            tokenizer.normalizer is not None
            or splitter["type"] != "ByteLevel"
            or splitter["add_prefix_space"]
            or tokenizer.model.end_of_word_suffix
            or tokenizer.model.continuing_subword_prefix
            or any(t.lstrip or t.rstrip for t in added.values())
            or not names.keys() >= set(ByteLevel.alphabet())
        ):
            return None
        sizes = np.zeros(max(names.values()) + 1, np.int64)
        for name, i in names.items():  # such vocabularies write each byte as one character
            sizes[i] = len(name.encode()) if i in added else len(name)
        return sizes

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, np.int32)
        self._starts = np.zeros(1 << 14, np.int64)
        self._starts_used = 1

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _encode_each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces, number of ids of each)."""
        coded = self._encode(pieces)
        return np.array([i for ids in coded for i in ids], np.int32), np.fromiter(map(len, coded), np.int64, len(coded))

    def _encode_joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that start with white space and don't end with it.

        A text can be cut between any two of them, and a few long texts take
        less time than many short ones. The sizes of the tokens tell where
        each piece ends.
        """
        ids, _ = self._encode_each(["".join(pieces[at : at + _JOINED]) for at in range(0, len(pieces), _JOINED)])
        ends = np.cumsum(np.fromiter((len(p.encode()) for p in pieces), np.int64, len(pieces)))
        return ids, np.diff(np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1, prepend=0)

    def _learn(self, pieces: list[str]) -> None:
        if self._sizes is None:
            self._add(pieces, self._encode_each)
            return
        words, others = [], []
        for piece in pieces:
            (words if piece[0] in _SPACE and not piece[-1].isspace() else others).append(piece)
        self._add(words, self._encode_joined)
        self._add(others, self._encode_each)

    def _add(self, pieces: list[str], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        for at in range(0, len(pieces), _TOGETHER):
            some = pieces[at : at + _TOGETHER]
            ids, lengths = encode(some)
            first, end = self._starts_used, self._starts_used + len(some)
            while end > len(self._starts):
                self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
            self._starts[first:end] = self._starts[first - 1] + np.cumsum(lengths)
            while self._starts[end - 1] > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            self._ids[self._starts[first - 1] : self._starts[end - 1]] = ids
            self._known.update(zip(some, range(first - 1, end - 1)))
            self._starts_used = end

    def _places(self, pieces: list[str]) -> np.ndarray:
        if len(self._known) + len(pieces) > _KNOWN_PIECES:
            self._forget()
        known = self._known
        self._learn([p for p in pieces if p not in known])
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))

    def _folded(self, data: np.ndarray, space: np.ndarray) -> np.ndarray:
        """The bytes with what the tokenizer's normalizer makes equal made equal first, so that more pieces repeat."""
        if self._one_space:
            data = np.where(space, np.uint8(32), data)
        if self._lowers:
            lower = data | (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
            whole = lower.tobytes()
            if not any(token in whole for token in self._added):  # they are looked for before the text is lower-cased
                return lower
        return data

    def _pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(place of each piece among the known ones, first piece of each text)."""
        data, offsets = texts_of(column)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        space = is_space(data)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        # A full stop or comma after an ASCII letter or digit starts a piece of its own.
        stop = (data[1:] == 0x2E) | (data[1:] == 0x2C)
        before = data[:-1] | 0x20
        stop &= ((before >= 0x61) & (before <= 0x7A)) | ((data[:-1] >= 0x30) & (data[:-1] <= 0x39))
        cut[1:-1] |= stop
        cut[offsets] = True
        if (data >= 0x80).any() or ((data >= 0x1C) & (data <= 0x1F)).any():
            odd = pa.compute.match_substring_regex(column.fill_null(""), _re2(_OTHER_SPACE)).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(odd):
                cut[offsets[i] + 1 : offsets[i + 1]] = False
        cuts = np.flatnonzero(cut)
        rows = np.searchsorted(cuts, offsets)
        data = self._folded(data, space)
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
        ).dictionary_encode()
        places = self._places(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        return places[pieces.indices.to_numpy()], rows

    def lengths(self, column: pa.Array) -> np.ndarray:
        """Number of ids of each text; a null text has none."""
        places, rows = self._pieces(column)
        total = np.zeros(len(places) + 1, np.int64)
        np.cumsum(self._starts[places + 1] - self._starts[places], out=total[1:])
        return total[rows[1:]] - total[rows[:-1]]

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offsets): text i has ids[offsets[i]:offsets[i + 1]]."""
        places, rows = self._pieces(column)
        first = self._starts[places]
        lengths = self._starts[places + 1] - first
        total = np.zeros(len(places) + 1, np.int64)
        np.cumsum(lengths, out=total[1:])
        where = np.repeat(first - total[:-1], lengths)
        where += np.arange(len(where))
        return self._ids[where], total[rows]


def _re2(pattern: str) -> str:
    """The pattern as Arrow's regular expressions take it, with code points written out."""
    return "".join(c if c in "[]-" else f"\\x{{{ord(c):x}}}" for c in pattern)


def with_end_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the ids of every text."""
    n = len(offsets) - 1
    out = np.full(len(ids) + n, end_id, np.int32)
    keep = np.ones(len(out), bool)
    keep[offsets[1:] + np.arange(n)] = False
    out[keep] = ids
    return out, offsets + np.arange(n + 1)
