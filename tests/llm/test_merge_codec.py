"""Backtracking encoder and offset-table decoder against the tokenizers library. All texts are made up."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from carrinho.llm.encoding import tokenizer_path
from carrinho.llm.merge_codec import MergeEncoder, TokenTexts, coded_documents_job, encode_and_decode

PARTS = ["a", "A", "b", " ", "  ", "\n", "\t", ".", ",", "'s", "1", "É", "́", "Σ", "ß", "<|endoftext|>", "　", "\x1c", "the", "日本", "😀", "\x00"]


def _library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path(name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_texts_are_the_library_s(name):
    rng = random.Random(3)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(1500)]
    letters = ["".join(rng.choice("abcdeinth") for _ in range(rng.randrange(60))) for _ in range(1500)]
    repeats = ["aaaa" * n for n in range(1, 30)] + ["ab" * 37, "z" * 30_000, "", " "]
    texts = mixed + letters + repeats
    ids, offsets = MergeEncoder(tokenizer_path(name)).ids(pa.array(texts))
    library, decoder = _library(name), TokenTexts(tokenizer_path(name))
    for i, text in enumerate(texts):
        want = library.encode(text, add_special_tokens=False).ids
        got = ids[offsets[i] : offsets[i + 1]]
        assert got.tolist() == want, text[:80]
        assert decoder.decode(got) == library.decode(want, skip_special_tokens=False).encode(), text[:80]


def test_ids_cut_inside_a_letter_decode_as_the_library_does():
    library, decoder = _library("byte_bpe_50k.json"), TokenTexts(tokenizer_path("byte_bpe_50k.json"))
    ids = library.encode("😀 日本語", add_special_tokens=False).ids
    for part in (ids[1:], ids[:-1], ids[::-1], ids[2:5]):
        assert decoder.decode(np.array(part)) == library.decode(part, skip_special_tokens=False).encode()


def test_documents_with_odd_rows(spark):
    # n_tokens stands in the table already; the result has only the new one.
    rows = [(1, "Hello, world", 0), (1, "Hello, world", 0), (2, None, 0), (3, "", 0), (None, "x<|endoftext|>y", 0), (4, "word " * 20_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
    got = sorted((tuple(r) for r in encode_and_decode(docs, tokenizer_path("word_bpe_49k.json")).collect()), key=str)
    library, want = _library("word_bpe_49k.json"), []
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        want.append((i, len(ids), *digests))
    assert got == sorted(want, key=str)
    assert encode_and_decode(docs.limit(0), tokenizer_path("word_bpe_49k.json")).count() == 0


def test_job_codes_every_document(spark, small_dir):
    result = coded_documents_job(spark, small_dir)
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert result.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
