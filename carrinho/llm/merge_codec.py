"""Byte-pair encoding by backtracking, and decoding by an offset table.

A word's encoding is the one sequence of tokens in which every two neighbours
fit, that is, in which the merges of their joined text give just these two.
The encoder takes the longest token that starts at the end of the last one and
fits it, and steps back where none does. An Aho-Corasick automaton finds the
tokens of a word in one pass, and a table remembers which pairs fit, so the
time grows with the length of the word and not with its number of merges.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carrinho.llm.batches import slices
from carrinho.llm.encoding import TextEncoder, tokenizer_path

_PAIRS = 1 << 20
_LAST = 1 << 16  # added to the last letter of a word where the vocabulary marks it
_BLOCK = 1 << 18


class MergeEncoder(TextEncoder):
    """Encodes columns of texts with the merges of a byte-pair tokenizer file."""

    def __init__(self, path: str):
        super().__init__(path)
        import ahocorasick

        model = json.loads(self._tokenizer.to_str())["model"]
        suffix = model["end_of_word_suffix"] or ""
        vocabulary, merges = model["vocab"], model["merges"]
        self._marks_end = bool(suffix)
        self._ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self._parts = {vocabulary[a + b]: (rank, vocabulary[a], vocabulary[b]) for rank, (a, b) in enumerate(merges)}
        if len(self._parts) != len(merges):
            raise ValueError(f"{path}: tokens that several merges give are not supported")
        self._tokens = ahocorasick.Automaton()
        special = self._tokenizer.get_added_tokens_decoder()
        for token, i in vocabulary.items():
            if i not in special:
                ends = self._marks_end and len(token) > len(suffix) and token.endswith(suffix)
                word = self._marked(token[: -len(suffix)]) if ends else token
                self._tokens.add_word(word, (i, len(word)))
        self._tokens.make_automaton()
        self._special = {t.content: i for i, t in special.items()}
        self._apart = re.compile("|".join(f"({re.escape(t)})" for t in self._special) or r"(?!)")
        self._fits = lru_cache(_PAIRS)(self._seam_holds)

    @staticmethod
    def _marked(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _LAST)

    def _seam_holds(self, left: int, right: int) -> bool:
        """Whether the merges of the joined text of two tokens never cross the seam between them.

        The merges that made both tokens are undone from the last one on. Each
        step shows two neighbours at the seam, and the merges that ended their
        time there; a merge of the two would have had to come before those.
        """
        left_ends = right_ends = math.inf
        while True:
            rank = self._ranks.get((left, right))
            if rank is not None and rank < left_ends and rank <= right_ends:  # of equal merges the left one comes first
                return False
            made_left, made_right = self._parts.get(left), self._parts.get(right)
            if made_left and (not made_right or made_left[0] > made_right[0]):
                left_ends, _, left = made_left
            elif made_right:
                right_ends, right, _ = made_right
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word as the pre-tokenizer gives it."""
        if self._marks_end:
            word = self._marked(word)
        starting: list[list[tuple[int, int]]] = [[] for _ in range(len(word) + 1)]
        for last, token in self._tokens.iter(word):  # by their ends, so the longest token of each start comes last
            starting[last + 1 - token[1]].append(token)
        taken, ends, left, dead = [], [0], [len(starting[0])], set()
        while ends[-1] < len(word):
            at = ends[-1]
            while left[-1]:
                left[-1] -= 1
                token, length = starting[at][left[-1]]
                if at + length not in dead and (not taken or self._fits(taken[-1], token)):
                    taken.append(token)
                    ends.append(at + length)
                    left.append(len(starting[at + length]))
                    break
            else:  # the text up to here has one encoding only, so no other way leads on from here
                if not taken:
                    raise ValueError("the vocabulary lacks a letter of this word")
                dead.add(at)
                taken.pop()
                ends.pop()
                left.pop()
        return taken

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        normalizer, words = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        coded = []
        for piece in pieces:
            ids: list[int] = []
            for part in filter(None, self._apart.split(piece)):
                if part in self._special:
                    ids.append(self._special[part])
                    continue
                for word, _ in words.pre_tokenize_str(normalizer.normalize_str(part) if normalizer else part):
                    ids += self.encode_word(word)
            coded.append(ids)
        return coded


class TokenTexts:
    """The texts of all tokens in one row of bytes, with an offset per id: decoding only copies."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        names = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        kind = json.loads(tokenizer.decoder.__getstate__())["type"] if tokenizer.decoder else None
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"{path}: decoders of type {kind} are not supported")
        self._spaced = kind is None  # without a decoder, tokens are joined by spaces as they stand
        if self._spaced:
            texts = {i: name.encode() + b" " for i, name in names.items()}
        else:
            # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as U+0100, U+0101, ...
            plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
            letters = {chr(b): b for b in plain}
            letters |= {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
            special = tokenizer.get_added_tokens_decoder()
            texts = {
                i: name.encode() if i in special else bytes(letters[c] for c in name) for i, name in names.items()
            }
        sizes = np.zeros(max(texts) + 2, np.int64)
        for i, text in texts.items():
            sizes[i + 1] = len(text)
        self._offsets = np.cumsum(sizes)
        self._bytes = np.frombuffer(b"".join(texts[i] for i in sorted(texts)), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a sequence of ids in UTF-8."""
        parts = []
        for at in range(0, len(ids), _BLOCK):
            some = ids[at : at + _BLOCK]
            first = self._offsets[some]
            sizes = self._offsets[some + 1] - first
            where = np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            where += np.arange(len(where))
            parts.append(self._bytes[where].tobytes())
        text = b"".join(parts)
        return text[:-1] if self._spaced else text.decode("utf-8", "replace").encode()


def encode_and_decode(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of its token ids, and digests of the ids and of the text decoded from them.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` over the decoded text in UTF-8, both in lower-case hex.
    A null text counts as empty and has no ids; repeated rows are coded each.
    """
    strings = [StructField(c, StringType()) for c in ("ids_sha256", "decoded_sha256")]
    schema = StructType([docs.schema[id], StructField("n_tokens", LongType()), *strings])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, texts = MergeEncoder(tokenizer), TokenTexts(tokenizer)
        for batch in slices(batches, text, 4 << 20):
            ids, offsets = encoder.ids(batch.column(text))
            each = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            columns = [
                batch.column(id),
                pa.array(np.diff(offsets)),
                pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in each], pa.string()),
                pa.array([hashlib.sha256(texts.decode(i)).hexdigest() for i in each], pa.string()),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return docs.select(id, text).mapInArrow(code, schema)


def coded_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of ids, and digests of the ids and the decoded text."""
    return encode_and_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
