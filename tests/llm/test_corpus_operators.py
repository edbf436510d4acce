"""Corpus operators on small tables with odd rows, against brute force and exact round trips. All texts are made up."""

import hashlib
import io
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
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
from carrinho.llm.batches import words_of
from carrinho.llm.encoding import TextEncoder, tokenizer_path
from carrinho.llm.hot_keys import hot_keys, join_dealt
from carrinho.llm.ngram_model import train_ngram_model
from carrinho.session import new_work_dir

# Besides id and text, columns whose names operators use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, length string, kept string, id string, key string"
WORDS = ["red", "green", "blue", "fish", "stone", "river", "Tall", "old,", "sings.", "été", "ночь", "x1", "##", "it's"]


def _texts():
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "", "a", "b", "c", "o"]) for _ in range(n))
    base = text(120).split(" ")
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 110, 6)]
    odd = [None, "", "", " \n ", "a", "one two", "<|endoftext|> x<|endoftext|>", "no break 　 space", "\x00\x1c ,.", text(30_000), "z" * 50_000]
    return odd + [" ".join(base)] * 20 + near + [text(rng.randrange(1, 300)) for _ in range(60)] + ["line one\nline one\n\nline two"] * 3


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "s"][i % 2], len(t or ""), "x", "x", "x", "x", "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _library_ids(name, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_whole_texts(name):
    rng = random.Random(1)
    parts = ["a", "A", "b", " ", "  ", "\n", "\t", ".", ",", "'s", "1", "!", "É", "́", "Σ", "ß", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "　", "\x1c"]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randrange(40))) for i in range(1500)}
    ids, offsets = TextEncoder(tokenizer_path(name)).ids(pa.array(texts.values()))
    assert {i: ids[offsets[i] : offsets[i + 1]].tolist() for i in texts} == _library_ids(name, texts)


def test_new_words_are_encoded_many_at_a_time(monkeypatch):
    name, given = "byte_bpe_50k.json", []
    encode = TextEncoder._encode
    monkeypatch.setattr(TextEncoder, "_encode", lambda self, pieces: given.extend(pieces) or encode(self, pieces))
    ends = ["", "'s", "é", "ночь", "<|endoftext|>", "!?", "\U0001f41f", "\x00"]
    texts = {i: " ".join(f"w{i}x{j}{ends[j % len(ends)]}" for j in range(100)) + " " * (i % 3) for i in range(50)}
    ids, offsets = TextEncoder(tokenizer_path(name)).ids(pa.array(texts.values()))
    assert {i: ids[offsets[i] : offsets[i + 1]].tolist() for i in texts} == _library_ids(name, texts)
    assert len(given) < 5000 / 20  # of 5000 different words


def test_other_tokenizers_are_refused(scratch):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"a": 0}, unk_token="a"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(f"{scratch}/words.json")
    with pytest.raises(ValueError, match="only byte-pair tokenizers"):
        TextEncoder(f"{scratch}/words.json")


def test_token_counts(docs, empty, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: (len((texts[i] or "").encode()), len(ids)) for i, ids in _library_ids("byte_bpe_50k.json", texts).items()}
    assert token_counts.count_tokens(empty, path).count() == 0


def test_shards_are_near_equal_and_slots_have_no_gaps(docs, empty, texts):
    rows = sharding.kd_shards(docs, ["lang", "source", "n_chars"], shards=3).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # One text holds half of all bytes: the others share the rest.
    assert max(sizes.values()) <= sum(sizes.values()) / 3 + max(r["size"] for r in rows)
    assert sharding.kd_shards(empty, ["lang"], shards=4).count() == 0


def test_equal_metadata_still_splits_evenly(spark):
    same = spark.range(4000).selectExpr("id as doc_id", "repeat('x', 99) as text", "'en' as lang")
    sizes = [r["count"] for r in sharding.kd_shards(same, ["lang"], target_bytes=25_000).groupBy("shard").count().collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 5


def test_packing_keeps_every_id_once(docs, empty, texts):
    want = {i: np.array([*ids, 2], "<u4") for i, ids in _library_ids("word_bpe_49k.json", texts).items()}
    path = tokenizer_path("word_bpe_49k.json")
    packed = packing.pack_pieces(packing.token_pieces(docs, path, window=256), 256)
    rows = packed.collect()
    found, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        found[r.doc_id][r.start] = bytes(r.ids)
        sequences[r.sequence_id][r.offset] = r.length
    assert {i: b"".join(p for _, p in sorted(parts.items())) for i, parts in found.items()} == {i: ids.tobytes() for i, ids in want.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts.items()):
            assert offset == end
            end += length
        assert end <= 256
    assert sorted(sequences) == list(range(len(sequences)))
    total = sum(map(len, want.values()))
    assert len(sequences) <= 1.05 * total / 256 + 1
    whole = packing.packed_sequences(packed).selectExpr("sum(octet_length(ids)) / 4 as n").first().n
    assert whole == total
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_encodes_little_text_at_a_time(spark, monkeypatch):
    encode, most = TextEncoder.ids, 2_200_000

    def ids(self, column):
        assert column.nbytes < most
        return encode(self, column)

    monkeypatch.setattr(TextEncoder, "ids", ids)
    docs = spark.range(20).coalesce(1).selectExpr("id AS doc_id", "repeat('word ', 60000) AS text")
    pieces = packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"))
    assert pieces.where("start = 0").count() == 20


def test_packed_documents_hold_their_ids(docs, texts):
    parts = defaultdict(dict)
    for r in packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json")).collect():
        parts[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    found = {i: [t for _, ids in sorted(p.items()) for t in ids] for i, p in parts.items()}
    assert found == {i: [*ids, 2] for i, ids in _library_ids("word_bpe_49k.json", texts).items()}


def test_sequence_plan_places_every_piece_once():
    rng = np.random.default_rng(2)
    for n in (0, 1, 7, 5000):
        lengths = Counter((rng.lognormal(5, 1.2, n).astype(int) % 1024 + 1).tolist())
        plan = packing.sequence_plan(dict(lengths), 1024)
        placed = defaultdict(list)
        for length, first, count, *_ in plan:
            placed[length] += range(first, first + count)
        assert {k: sorted(v) for k, v in placed.items()} == {k: list(range(v)) for k, v in lengths.items()}


def test_token_files_round_trip(spark, docs, empty, texts):
    folder = new_work_dir(spark, "test-tokens")
    manifest = token_files.write_token_files(docs, folder, tokenizer_path("byte_bpe_50k.json"), file_tokens=5_000)
    assert manifest.count() > 2
    start = 0
    want = _library_ids("byte_bpe_50k.json", texts)
    for r in token_files.read_token_files(manifest, docs.schema["doc_id"]).orderBy("doc_id").collect():
        assert r.start == start
        assert np.frombuffer(r.ids, "<u4").tolist() == [*want[r.doc_id], 2]
        start += len(want[r.doc_id]) + 1
    none = token_files.write_token_files(empty, new_work_dir(spark, "test-none"), tokenizer_path("byte_bpe_50k.json"))
    assert token_files.read_token_files(none, docs.schema["doc_id"]).count() == 0


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_any_token_can_be_read_alone(n):
    ids = np.random.default_rng(n).choice([3, 255, 256, 65_535, 65_536, 4_000_000_000], n).astype(np.uint32)
    file = token_files.TokenFile(io.BytesIO(token_files.token_file(ids, pa.table({"id": [1], "first": [0]}))))
    assert [file.token(i) for i in range(n)] == ids.tolist()
    for a, b in [(0, n), (n // 3, n // 2), (n, n)]:
        assert file.range(a, b).tolist() == ids[a:b].tolist()
    with pytest.raises(IndexError):
        file.token(n)


def _shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_brute_force(docs, empty, texts, words):
    sets = {i: _shingles(t, words) for i, t in texts.items()}
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    got = near_duplicates.near_duplicate_groups(docs, words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), top(i), top(i) == i) for i in texts
    }
    assert near_duplicates.near_duplicate_groups(empty, words).count() == 0


@pytest.mark.parametrize("few", [2, 64])
def test_texts_unlike_their_hub_are_compared_in_small_blocks(spark, monkeypatch, few):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]

    def changed(words, places):
        return [f"x{rng.random()}" if i in places else w for i, w in enumerate(words)]

    # Variants of one text, each too unlike the others, and a near copy of every fourth.
    variants = [changed(base, rng.sample(range(120), 7)) for _ in range(160)]
    copies = [changed(v, [60]) for v in variants[::4]]
    rows = [(i, " ".join(words)) for i, words in enumerate(variants + copies)]
    link_blocks = near_duplicates._block_links

    def bounded(percent):
        link = link_blocks(percent)

        def check(block):
            assert block.num_rows <= 100
            return link(block)

        return check

    monkeypatch.setattr(near_duplicates, "_FEW", few)
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", 20)
    monkeypatch.setattr(near_duplicates, "_block_links", bounded)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i if i < 160 else (i - 160) * 4 for i, _ in rows}


def test_comparisons_of_templated_texts_grow_with_their_number_only(spark, monkeypatch):
    compare, compared = near_duplicates._compared, []

    def counted(*args):
        found = compare(*args)
        compared.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates, "_compared", counted)
    rng, template = random.Random(1), " ".join(f"t{i}" for i in range(60))
    rows = [(i, template + "".join(f" w{rng.randrange(20_000)}" for _ in range(22))) for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for n in (1_000, 4_000):
        compared.clear()
        assert near_duplicates.near_duplicate_groups(docs.where(F.col("doc_id") < n), words=2).where("not kept").isEmpty()
        assert sum(compared) < 4 * n


def _rows_moved(plan):
    """The most rows that one exchange of an executed plan wrote."""
    own = plan.metrics().apply("shuffleRecordsWritten").value() if plan.nodeName() == "Exchange" else 0
    children = plan.children()
    return max([own, *(_rows_moved(children.apply(i)) for i in range(children.size()))])


def test_only_texts_that_may_have_duplicates_are_moved(spark, monkeypatch):
    shingle_sets, moved = near_duplicates._shingle_sets, []

    def watched(docs, *args):
        docs.collect()
        moved.append(_rows_moved(docs._jdf.queryExecution().executedPlan()))
        return shingle_sets(docs, *args)

    monkeypatch.setattr(near_duplicates, "_shingle_sets", watched)
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))) for i in range(500)]
    rows += [(500 + i, rows[i][1] + " more") for i in range(5)]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.doc_id: r.component_id for r in got} == {i: i % 500 for i, _ in rows}
    assert 0 < moved[0] < 50


def test_texts_without_an_id_are_linked_with_nothing(spark):
    rows = [(None, "one text of some words"), (2, "one text of some words"), (1, "one text of some words"), (None, None)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, got.collect())) == Counter([(None, 1, None, True), (None, 0, None, True), (1, 1, 1, True), (2, 1, 1, False)])


def test_one_row_is_kept_of_repeated_documents(spark):
    rows = [(1, "one text of some words"), (1, "one text of some words"), (2, "one text of some words"), (3, None), (3, None), (4, "another")]
    rows += [(5, "first text of this id"), (5, "quite different words here instead")]
    kept = near_duplicates.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(set(rows) - {rows[2]}, key=str)


def test_hot_keys_join_in_many_tasks(spark):
    # One key holds a third of the rows; one is null, one has no group.
    rows = spark.range(9_000).selectExpr("id as v", "case when id % 3 = 0 then -1 when id > 1 then id % 700 end as k")
    groups = rows.where("k <> 5").groupBy("k").agg(F.count("*").alias("n"), F.max("v").alias("top"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_dealt(rows, groups, hot_keys(groups, "k", "n"), "k", "v").withColumn("task", F.spark_partition_id()).collect()
        want = rows.join(groups, "k").select("k", "v", "n", "top").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.k, r.v, r.n, r.top) for r in joined) == sorted(map(tuple, want))
    assert max(Counter(r.task for r in joined).values()) < len(joined) / 4
    assert hot_keys(groups.limit(0), "k", "n") is None
    assert join_dealt(rows, groups, None, "k", "v").count() == len(want)


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 16, (300, 54)).astype(np.uint16)
    b = a.copy()
    for row in b:
        row[rng.choice(54, 17, replace=False)] ^= np.uint16(1)
    keys = near_duplicates.chunk_keys(np.concatenate([a, b]))
    assert all(set(x.tolist()) & set(y.tolist()) for x, y in zip(keys[:300], keys[300:]))
    assert not set(keys[0].tolist()) & set(keys[1].tolist())


def test_benchmark_passages_match_brute_force(spark, docs, empty, texts):
    base = texts[11].split(" ")
    items = {0: None, 1: "", 2: "River OLD,", 7: "sings", 3: " ".join(base[10:40]), 4: " ".join(base[50:56]).upper(), 5: " ".join(texts[9].split(" ")[20_000:20_050])}
    items[6] = "nobody wrote these words in that order before today or ever will"
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = set()
    for k, item in items.items():
        own = _shingles(item, min(5, len((item or "").split()))) if (item or "").split() else set()
        want |= {(i, k) for i, t in texts.items() if own and len(own & _shingles(t, min(5, len(item.split())))) >= 0.8 * len(own)}
    assert {k for _, k in want} >= {3, 5}
    for at_once in (5_000, 3):
        got = decontamination.benchmark_passages(docs, benchmark, items_per_pass=at_once)
        assert {(r.doc_id, r.item_id) for r in got.collect()} == want
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert sorted(clean.columns) == sorted(docs.columns)
    assert {r.doc_id for r in clean.collect()} == set(texts) - {i for i, _ in want}
    assert decontamination.benchmark_passages(empty, benchmark).count() == 0
    assert decontamination.benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_three_words_in_all_hold_only_items_as_short(spark):
    three = spark.createDataFrame([(1, "only three words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert decontamination.benchmark_passages(three, items).count() == 0
    assert decontamination.benchmark_passages(three, three.withColumnRenamed("doc_id", "item_id")).count() == 1


def test_only_contaminated_rows_go(spark):
    passage = "these seven words are on the test"
    rows = [(1, f"so {passage} today"), (1, "clean"), (None, passage), (None, "clean"), (None, None), (2, "clean"), (2, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = decontamination.remove_contaminated(docs, items).collect()
    assert Counter(map(tuple, left)) == Counter(r for r in rows if passage not in (r[1] or ""))


@pytest.fixture(scope="module")
def labelled(spark):
    """Plain sentences, and shouted or sign-ridden ones labelled poor."""
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = [rng.choice(WORDS[:7]) + rng.choice("aeiou") for _ in range(rng.randrange(20, 60))]
        good = i % 3 > 0
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!" for w in words), "site" + str(i % 4), "en", int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    return table.drop("quality"), table.select("doc_id", "quality")


def test_quality_rules(spark, docs, empty, texts, labelled):
    model = train_ngram_model(*labelled, "quality", sample_rows=300)
    labels = labelled[1].withColumnRenamed("quality", "label")
    judged = quality_rules.apply_quality_rules(labelled[0], model).join(labels, "doc_id")
    right = [r.kept == bool(r.label) for r in judged.collect()]
    assert sum(right) >= 0.97 * len(right)
    for r in quality_rules.apply_quality_rules(docs, model).collect():
        words = (texts[r.doc_id] or "").encode().split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in (texts[r.doc_id] or "").encode().split(b"\n") if line.split()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.apply_quality_rules(empty, model).count() == 0


def test_site_quality(docs, empty, texts, labelled):
    model = train_ngram_model(*labelled, "quality", sample_rows=300)
    judged = site_quality.site_quality(labelled[0], model).join(labelled[1].withColumnRenamed("quality", "label"), "doc_id").collect()
    assert sum(r.kept == bool(r.label) for r in judged) >= 0.97 * len(judged)
    assert {r.doc_id for r in site_quality.site_quality(docs, model).collect()} == set(texts)
    assert site_quality.site_quality(empty, model).count() == 0


def test_site_quality_equals_a_plain_version(spark, labelled):
    model = train_ngram_model(*labelled, "quality", sample_rows=300)
    rows = [(r.doc_id, r.text, f"s{min(i % 7, 4)}" if i % 11 else None, f"l{i % 3}" if i % 5 else None) for i, r in enumerate(labelled[0].take(90))]
    rows += [(1000, rows[0][1], "alone", "l0"), (1000, rows[0][1], "alone", "l0"), (None, None, "alone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    evidence = site_quality.document_evidence(docs, model, ["doc_id", "source", "lang"]).collect()
    prior = np.log(model.base_rate / (1 - model.base_rate))
    sites, sections = defaultdict(list), defaultdict(list)
    for r in evidence:
        good = 1 / (1 + np.exp(-r.evidence - prior))
        for of in (sites[r.source], sections[r.source, r.lang]):
            of.append(good)

    def weight(groups):  # (documents, share above)
        spread = sum(len(g) * (np.mean(g) - above) ** 2 for g, above in groups)
        chance, most = sum(a * (1 - a) for _, a in groups), sum(len(g) * a * (1 - a) for g, a in groups)
        ratio = (spread - chance) / (most - chance)
        return min(max(1 / ratio - 1, 1), 1e4) if ratio > 1e-4 else 1e4

    every = (sum(map(sum, sites.values())) + 0.5) / (len(evidence) + 1)
    w1 = weight([(g, every) for g in sites.values()])
    w2 = weight([(g, (sum(sites[s]) + w1 * every) / (len(sites[s]) + w1)) for (s, _), g in sections.items()])
    want = []
    for r in evidence:
        good = 1 / (1 + np.exp(-r.evidence - prior))
        site = (sum(sites[r.source]) - good + w1 * every) / (len(sites[r.source]) - 1 + w1)
        group = sections[r.source, r.lang]
        share = (sum(group) - good + w2 * site) / (len(group) - 1 + w2)
        want.append((r.doc_id, site, share, 1 / (1 + np.exp(-r.evidence) * (1 - share) / share)))
    got = [(r.doc_id, r.site_share, r.section_share, r.quality) for r in site_quality.site_quality(docs, model).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    for a, b in zip(sorted(got, key=key), sorted(want, key=key), strict=True):
        assert a[0] == b[0] and np.allclose(a[1:], b[1:], atol=1e-4)


def test_scores_do_not_depend_on_other_rows(docs, texts, labelled):
    model = train_ngram_model(*labelled, "quality", sample_rows=300)
    score = lambda some: model.log_odds(words_of(pa.array(some, pa.string()))).tolist()
    alone = [score([t])[0] for t in texts.values()]
    assert score(list(texts.values())) == alone
    assert score(list(texts.values())[::-1]) == alone[::-1]
    judge = lambda n: {r.doc_id: tuple(r) for r in quality_rules.apply_quality_rules(docs.repartition(n), model).collect()}
    assert judge(1) == judge(7)


def test_model_without_labels_gives_even_odds(docs, labelled):
    model = train_ngram_model(docs, labelled[1].limit(0), "quality")
    assert {r.quality for r in quality_rules.apply_quality_rules(docs, model).collect()} == {0.5}


def test_languages_of_held_out_documents(spark, small_dir, docs, empty, texts):
    corpus = spark.read.parquet(f"{small_dir}/documents.parquet")
    known = language_id.learn_languages(corpus.where(~language_id.in_fold("doc_id", 1)))
    held_out = corpus.where(language_id.in_fold("doc_id", 1))
    found = language_id.identify_languages(held_out, known, ["doc_id", "lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = {r.doc_id: r for r in language_id.identify_languages(docs, known).collect()}
    assert set(odd) == set(texts)
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2, 3))
    assert all(0 <= r.score <= 1 for r in odd.values())
    again = language_id.identify_languages(docs.withColumn("score", F.lit("x")), known)  # its own column gives way
    assert again.columns == [*docs.columns, "lang_pred", "score"] and dict(again.dtypes)["score"] == "double"
    assert language_id.identify_languages(empty, known).count() == 0
    nothing = language_id.learn_languages(empty)
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_texts_in_unknown_languages_go(spark, medium_dir):
    corpus = spark.read.parquet(f"{medium_dir}/documents.parquet")
    some = corpus.withColumn("lang", F.when(F.col("lang") != "es", F.col("lang")))
    kept = language_id.keep_known_languages(some).groupBy(F.col("lang").isNull().alias("unknown")).count().collect()
    kept, known = {r.unknown: r["count"] for r in kept}, some.where("lang is not null").count()
    assert kept[False] >= 0.99 * known
    assert kept.get(True, 0) <= 0.1 * (some.count() - known)


def test_warc_round_trip(spark, scratch):
    html = [None, "", "<p>a</p>", "<p>a</p>", "é" * 70_000, "\r\n\r\nWARC/1.1\r\n\r\n", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i}" if i else None, h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, refers_to string")
    warc.write_warc(pages.repartition(2), f"{scratch}/w", file_bytes=300)
    rows = {int(r.record_id.split(":")[-1]): r for r in warc.read_warc(spark, f"{scratch}/w").collect()}
    assert set(rows) == set(range(len(html)))
    for i, h in enumerate(html):
        data, last = (h or "").encode(), max(j for j, x in enumerate(html) if (x or "") == (h or ""))
        assert rows[i].record_type == ("response" if i == last else "revisit")
        assert rows[i].refers_to == (None if i == last else f"urn:page:{last}")
        assert rows[i].payload == (data if i == last else None)
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), warc.payload_digest(data))
    some = warc.read_warc(spark, f"{scratch}/w", payload=False).where("record_type = 'revisit' and target_uri like 'http://x/%'")
    assert "Filter (" not in some._jdf.queryExecution().executedPlan().toString()
    assert some.count() == 2
    warc.write_warc(pages.limit(0), f"{scratch}/none")
    assert warc.read_warc(spark, f"{scratch}/none").count() == 0


def test_warc_keeps_every_payload_of_repeated_ids(spark, scratch):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "c"), (2, "a"), (3, "c"), (None, "a"), (None, "d"), (0, "b")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "'http://x' as url", "html")
    warc.write_warc(pages.repartition(3), f"{scratch}/w")
    found = warc.read_warc(spark, f"{scratch}/w").collect()
    assert len(found) == len(rows)
    assert {bytes(r.payload) for r in found if r.payload is not None} == {b"a", b"b", b"c", b"d"}
    revisits = Counter((r.record_id, r.refers_to, r.payload_digest) for r in found if r.record_type == "revisit")
    a, b, c = (warc.payload_digest(x) for x in (b"a", b"b", b"c"))
    assert revisits == {("urn:page:1", "urn:page:2", a): 1, ("urn:page:2", "urn:page:3", c): 1, ("urn:page:0", "urn:page:1", b): 1}


def test_warc_of_other_writers():
    import gzip

    record = warc._record("7", "http://x", b"<p>hello</p>" * 9000, None, "2020-01-01T00:00:00Z")
    for data in (record * 3, gzip.compress(record) * 3):
        rows = list(warc.read_records(io.BytesIO(data)))
        assert [hashlib.sha1(r["payload"]).digest() for r in rows] == [hashlib.sha1(b"<p>hello</p>" * 9000).digest()] * 3
        assert list(warc.read_records(io.BytesIO(data), lambda r: False)) == []


def test_pipeline_stages_pass_documents_on(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_dir)
        assert sorted(left.columns) == sorted(docs.columns)
        assert 0.6 * docs.count() < left.count() <= docs.count()
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() >= packed.select("doc_id").distinct().count() > 0
    lengths = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    sequences = packing.packed_sequences(packed).join(lengths, "sequence_id").collect()
    assert sequences and all(len(r.ids) == 4 * r.n for r in sequences)
