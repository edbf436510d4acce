"""The corpus jobs over a folder of tables: columns, fixed limits and folds, and rows for every document or page."""

import zlib

import pytest
from pyspark.sql import functions as F

from carrinho.llm import (
    decontamination,
    language_id,
    near_duplicates,
    packing,
    quality_rules,
    sharding,
    site_quality,
    token_counts,
    token_files,
    warc,
)

BY_DOCUMENT = [
    (sharding.balanced_shards_job, ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]),
    (token_files.token_files_job, ["doc_id", "start", "n_tokens", "ids_crc32"]),
    (token_counts.token_counts_job, ["doc_id", "n_bytes", "n_tokens", "over_limit"]),
    (near_duplicates.near_duplicates_job, ["doc_id", "n_shingles", "component_id", "kept"]),
    (
        quality_rules.quality_rules_job,
        ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"],
    ),
    (site_quality.site_quality_job, ["doc_id", "evidence", "site_share", "section_share", "quality", "kept"]),
    (language_id.language_id_job, ["doc_id", "held_out", "lang_pred", "score"]),
]


@pytest.fixture(scope="module")
def doc_ids(spark, small_dir):
    return sorted(r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").collect())


@pytest.mark.parametrize("job,columns", BY_DOCUMENT, ids=[job.__name__ for job, _ in BY_DOCUMENT])
def test_one_row_per_document(spark, small_dir, doc_ids, job, columns):
    result = job(spark, small_dir)
    assert result.columns == columns
    rows = result.collect()
    assert sorted(r.doc_id for r in rows) == doc_ids
    for r in rows:
        if "over_limit" in columns:
            assert r.over_limit == (r.n_tokens > 512)
        if "held_out" in columns:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)


def test_packed_pieces_cover_every_document(spark, small_dir, doc_ids):
    result = packing.packed_documents_job(spark, small_dir)
    assert result.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    whole = result.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("m")).collect()
    assert sorted(r.doc_id for r in whole) == doc_ids and all(r.n == r.m for r in whole)
    assert result.where("offset + length > 4096").isEmpty()


def test_benchmark_passages_name_known_items(spark, small_dir, doc_ids):
    result = decontamination.benchmark_passages_job(spark, small_dir)
    assert result.columns == ["doc_id", "item_id", "containment"]
    items = {r.item_id for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    assert all(r.item_id in items and r.containment >= 0.8 for r in result.collect())


def test_archived_pages_refer_to_the_last_page_with_their_payload(spark, small_dir):
    result = warc.page_archives_job(spark, small_dir)
    assert result.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    last = {html: page for page, html in sorted(pages.items())}
    want = {i: (len(h), warc.payload_digest(h), *(("response", None) if last[h] == i else ("revisit", last[h]))) for i, h in pages.items()}
    assert {r.page_id: tuple(r)[1:] for r in result.collect()} == want


def test_each_cut_of_the_tree_lies_along_its_widest_dimension(spark, small_dir):
    docs, names = spark.read.parquet(f"{small_dir}/documents.parquet"), ["lang", "source", "n_chars"]
    places = docs.select("doc_id", *[sharding._place(docs, c).alias(c) for c in names])
    rows = sharding.kd_shards(docs, names, shards=16).join(places, "doc_id").collect()
    largest = max(r["size"] for r in rows)

    def check(low, high):
        if high - low == 1:
            return
        here, middle = [r for r in rows if low <= r.shard < high], (low + high) // 2
        left, right = [r for r in here if r.shard < middle], [r for r in here if r.shard >= middle]
        spans = {c: max(r[c] for r in here) - min(r[c] for r in here) for c in names}
        wide = [c for c in names if spans[c] == max(spans.values())]
        assert any(max(r[c] for r in left) <= min(r[c] for r in right) for c in wide)
        total = sum(r["size"] for r in here)
        assert abs(sum(r["size"] for r in left) - total / 2) <= largest + total / 1000
        check(low, middle)
        check(middle, high)

    check(0, 16)
