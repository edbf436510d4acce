"""Groups of near-duplicate documents: multi-index Hamming join of MinHash signatures.

1. Documents with the same set of word shingles become one text.
2. A text's signature is 54 minima of 16 bits, in 9 chunks of 6. If two
   signatures differ in at most 17 places, some chunk differs in at most one
   (pigeonhole). So each text is filed under every chunk with each of its
   places left out: all pairs within that distance share a key. At a Jaccard
   similarity of 0.8, all but 7 in 100,000 pairs share one.
3. The texts of a key are not paired with each other. Each is compared with
   the key's hub, the text that shares most keys with others. Comparisons
   count the full sets of shingles.
4. Texts of one template share keys without being duplicates. So where a hub
   has texts too unlike it, its texts are filed anew under their rarest fifth
   of shingles, of which any two duplicates share one, and compared with the
   hubs of these keys. A text unlike such a hub too is compared with the other
   texts of the key if they are few. Else the hub's texts of such keys are
   compared in blocks.
5. Documents reachable over these links are one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from carrinho.llm.batches import mix, shingle_hashes, slices, words_of
from carrinho.llm.hot_keys import hot_keys, join_dealt
from carrinho.operators.graph import connected_components
from carrinho.session import materialize, temporary_tables

CHUNKS, PLACES = 9, 6
_MULTIPLIERS = mix(np.arange(101, 101 + CHUNKS * PLACES, dtype=np.uint64)) | np.uint64(1)
_BLOCK_TEXTS = 2_000
_FEW = 64  # texts of a key that are compared one by one
Keep = Callable[[DataFrame], DataFrame]
_BINS = 1 << 16  # of shingles counted together, to tell rare from frequent ones
_MARKS = 1 << 25  # bits that ids are hashed to, to find the rows that a join needs


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the minima of a non-empty set of shingle hashes."""
    low = np.full(len(_MULTIPLIERS), 0xFFFFFFFFFFFFFFFF, np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        np.minimum(low, (_MULTIPLIERS[:, None] * shingles[None, at : at + (1 << 14)]).min(1), out=low)
    return (low & np.uint64(0xFFFF)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of each signature (rows): every chunk with each place left out."""
    places = np.arange(CHUNKS * PLACES, dtype=np.uint64) << np.uint64(16)
    terms = mix(signatures.astype(np.uint64) + places).reshape(-1, CHUNKS, PLACES)
    keys = terms.sum(2, keepdims=True) - terms + places.reshape(1, CHUNKS, PLACES)
    return mix(keys).reshape(-1, CHUNKS * PLACES).view(np.int64)


def _fingerprints(docs: DataFrame, words: int, id: str, text: str) -> DataFrame:
    """Per document the size of its shingle set, a 128-bit fingerprint of the set, and its signature."""
    schema = StructType(
        [StructField("id", docs.schema[id].dataType)]
        + [StructField(c, LongType()) for c in ("n_shingles", "set_a", "set_b")]
        + [StructField("signature", BinaryType())]
    )

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            w = words_of(batch.column(text), lower=True)
            numbers = np.zeros((batch.num_rows, 3), np.int64)
            signatures: list[bytes | None] = []
            for i in range(batch.num_rows):
                s = np.unique(shingle_hashes(w.hashes[w.rows[i] : w.rows[i + 1]], words))
                numbers[i] = len(s), s.sum().astype(np.int64), mix(s).sum().astype(np.int64)
                signatures.append(signature(s).tobytes() if len(s) else None)
            yield pa.record_batch(
                [batch.column(id), *[pa.array(np.ascontiguousarray(c)) for c in numbers.T], pa.array(signatures, pa.binary())],
                names=schema.names,
            )

    return docs.select(id, text).mapInArrow(fingerprint, schema)


def _keys(texts: DataFrame) -> DataFrame:
    """(key, id, size) for each of the keys of each text."""
    schema = StructType([texts.schema["id"], texts.schema["size"], StructField("keys", ArrayType(LongType()))])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = b"".join(batch.column("signature").to_pylist())
            keys = chunk_keys(np.frombuffer(raw, np.uint16).reshape(-1, CHUNKS * PLACES))
            ends = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
            keys = pa.ListArray.from_arrays(ends, keys.ravel())
            yield pa.record_batch([batch.column("id"), batch.column("size"), keys], names=schema.names)

    return texts.select("id", "size", "signature").mapInArrow(file, schema).select(F.explode("keys").alias("key"), "id", "size")


def _shingle_sets(docs: DataFrame, words: int, id: str, text: str) -> DataFrame:
    schema = StructType([StructField("id", docs.schema[id].dataType), StructField("shingles", ArrayType(LongType()))])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            w = words_of(batch.column(text), lower=True)
            sets = [np.unique(shingle_hashes(w.hashes[a:b], words)) for a, b in zip(w.rows[:-1], w.rows[1:])]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64)
            yield pa.record_batch([batch.column(id), pa.ListArray.from_arrays(ends, flat)], names=schema.names)

    return docs.select(id, text).mapInArrow(collect, schema)


def _likely(rows: DataFrame, id: str, among: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in the one column of ``among``, and few others.

    Texts and sets of shingles are large, and most joins need few of them. This
    leaves out the rest before the join moves them. What is broadcast is one
    bit per hash, so its size is bounded.
    """

    def mark(c: str) -> Column:
        return F.xxhash64(c).bitwiseAND(_MARKS - 1)

    def place(c: str) -> Column:
        return mark(c).bitwiseAND(63).cast("int")

    other = among.columns[0]
    bits = F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_bits")
    marks = among.select(F.shiftright(mark(other), 6).alias("_word"), place(other).alias("_place")).groupBy("_word").agg(bits)
    found = rows.withColumn("_word", F.shiftright(mark(id), 6)).join(F.broadcast(marks), "_word")
    return found.where(F.getbit("_bits", place(id)) == 1).select(*rows.columns)


def _similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return shared * 100 >= (a + b - shared) * percent


def _block_links(percent: int):
    """Compare the texts marked ``query`` with those marked ``member``; return links that connect what is linked."""

    def link(block: pa.Table) -> pa.Table:
        block = block.sort_by([("member", "descending")])
        members = pc.sum(block.column("member")).as_py() or 0
        if not members:
            return pa.table({"src": block.column("id")[:0], "dst": block.column("id")[:0]})
        sets = block.column("shingles").combine_chunks()
        ids, query = block.column("id"), block.column("query").to_numpy()
        ends = sets.offsets.to_numpy() - sets.offsets[0].as_py()
        sizes = np.diff(ends)
        values, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        member_codes, member_sizes = codes[: ends[members]], sizes[:members]
        marked = np.zeros(len(values), np.int64)
        group = list(range(len(sizes)))
        links: list[tuple[int, int]] = []

        def top(i: int) -> int:
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        for q in np.flatnonzero(query):
            own = codes[ends[q] : ends[q + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[member_codes], ends[:members])
            marked[own] = 0
            for m in np.flatnonzero(shared * 100 >= (sizes[q] + member_sizes - shared) * percent):
                a, b = top(int(q)), top(int(m))
                if a != b:
                    group[a] = b
                    links.append((int(q), int(m)))
        a, b = (pa.array([x[k] for x in links], pa.int64()) for k in (0, 1))
        return pa.table({"src": ids.take(a), "dst": ids.take(b)})

    return link


def _filed_with_hub(keys: DataFrame, percent: int, keep: Keep, wanted: Column | None = None) -> DataFrame:
    """(key, n, id, size, hub, alike) of the texts that share a key, but for the hub, which shares most with others.

    ``alike`` tells whether the sizes of text and hub let them be similar. Of
    keys with the same texts, one stays. ``wanted`` is an aggregate that tells
    which keys matter.
    """
    texts = {"n": F.count("*"), "first": F.min("id"), "texts": F.bit_xor(F.xxhash64("id"))}
    shared = keys.groupBy("key").agg(*[f.alias(c) for c, f in texts.items()], (F.lit(True) if wanted is None else wanted).alias("wanted"))
    shared = keep(shared.where("n > 1 and wanted").groupBy(*texts).agg(F.min("key").alias("key")).select("key", "n"))
    hot = hot_keys(shared, "key", "n")
    filed = keep(join_dealt(keys.select("key", "id", "size"), shared, hot, "key", "id"))
    weight = filed.groupBy("id").agg(F.sum("n").alias("weight"))
    hub = F.max_by(F.struct(F.col("id").alias("hub"), F.col("size").alias("hub_size")), F.struct("weight", "id"))
    hubs = filed.join(weight, "id").groupBy("key").agg(hub.alias("_hub")).select("key", "_hub.*")
    alike = _sizes_alike("size", "hub_size", percent).alias("alike")
    return join_dealt(filed, hubs, hot, "key", "id").where("id != hub").select("key", "n", "id", "size", "hub", alike)


def _sizes_alike(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _hot_hubs(pairs: DataFrame, keep: Keep) -> DataFrame:
    return hot_keys(keep(pairs.groupBy("hub").agg(F.count("*").alias("n"))), "hub", "n")


def _compared(pairs: DataFrame, hot: DataFrame | None, sets: DataFrame, percent: int, keep: Keep) -> DataFrame:
    """(hub, id, near): whether each text is as similar to its hub as asked; sets are read for pairs that are ``alike``."""
    alike = pairs.where("alike").select("hub", "id")
    hub_sets = _likely(sets, "id", alike.select("hub")).select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    near = _similar(shared, F.size("shingles"), F.size("hub_shingles"), percent)
    own = alike.join(_likely(sets, "id", alike.select("id")), "id")
    compared = join_dealt(own, hub_sets, hot, "hub", "id").select("hub", "id", near.alias("near"))
    return keep(compared.unionByName(pairs.where("not alike").select("hub", "id", F.lit(False).alias("near"))))


def _families(compared: DataFrame) -> DataFrame:
    """Hubs with several texts, of which some are unlike the hub, and the numbers of both.

    Two texts near their hub are linked over it. Of other pairs, one is unlike the hub.
    """
    counts = [F.count("*").alias("size"), F.count_if(~F.col("near")).alias("unlike")]
    return compared.groupBy("hub").agg(*counts).where("size > 1 and unlike > 0")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(id, size, keys): the rarest shingles of each text, as many as its duplicates cannot all lack.

    Two sets that share ``percent`` of all their shingles miss less than the
    rest of either. In one order of all shingles, the first ones of both, one
    more than may be missed, so have one in common.
    """
    bins = sets.select(F.explode("shingles").alias("s")).groupBy(F.col("s").bitwiseAND(_BINS - 1).alias("bin")).count().toArrow()
    counts = np.zeros(_BINS, np.int64)
    counts[bins.column("bin").to_numpy()] = bins.column("count").to_numpy()
    schema = StructType([sets.schema["id"], StructField("size", IntegerType()), StructField("keys", ArrayType(LongType()))])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for shingles in (s.values.to_numpy() for s in batch.column("shingles")):
                most = len(shingles) - -(-len(shingles) * percent // 100) + 1
                keys.append(shingles[np.lexsort((shingles, counts[shingles & (_BINS - 1)]))[:most]])
            sizes = batch.column("shingles").value_lengths().cast(pa.int32())
            yield pa.record_batch([batch.column("id"), sizes, pa.array(keys, pa.list_(pa.int64()))], names=schema.names)

    return sets.select("id", "shingles").mapInArrow(choose, schema)


def _links(docs: DataFrame, texts: DataFrame, words: int, percent: int, id: str, text: str, keep: Keep) -> DataFrame:
    """Links (src, dst) that connect the texts whose similarity reaches ``percent``; ``keep`` stores tables between steps."""
    pairs = keep(_filed_with_hub(_keys(texts), percent, keep).select("hub", "id", "alike").distinct())
    wanted = pairs.select("id").unionByName(pairs.select(F.col("hub").alias("id"))).distinct()
    likely = _likely(docs.select(id, text), id, wanted)
    sets = keep(_shingle_sets(likely.join(wanted.withColumnRenamed("id", id), id), words, id, text))
    hot = _hot_hubs(pairs, keep)
    first = _compared(pairs, hot, sets, percent, keep)
    in_doubt = join_dealt(first, _families(first).select("hub"), hot, "hub", "id")
    in_doubt = keep(in_doubt.groupBy("id").agg(F.bool_or(~F.col("near")).alias("unlike")))
    filed = keep(_rare_shingles(sets, percent).join(in_doubt, "id")).select(
        F.explode("keys").alias("key"), "id", "size", "unlike"
    )
    rare = keep(_filed_with_hub(filed, percent, keep, F.bool_or("unlike")))
    pairs = keep(rare.select("hub", "id", "alike").distinct())
    second = _compared(pairs, _hot_hubs(pairs, keep), sets, percent, keep)

    few = rare.where((F.col("n") > 2) & (F.col("n") <= _FEW))
    unlike = few.join(second.where("not near"), ["hub", "id"]).select("key", F.col("id").alias("other"), F.col("size").alias("other_size"))
    pairs = unlike.join(few, "key").where((F.col("id") != F.col("other")) & _sizes_alike("size", "other_size", percent))
    pairs = keep(
        pairs.select(F.least("id", "other").alias("hub"), F.greatest("id", "other").alias("id"), F.lit(True).alias("alike")).distinct()
    )
    third = _compared(pairs, _hot_hubs(pairs, keep), sets, percent, keep)

    many = keep(second.join(rare.where(F.col("n") > _FEW).select("hub", "id").distinct(), ["hub", "id"]))
    hot_hubs = _hot_hubs(many, keep)
    families = _families(many).select(
        "hub", *[F.ceil(F.col(n) / _BLOCK_TEXTS).cast("int").alias(f"{n}_blocks") for n in ("size", "unlike")]
    )
    family = join_dealt(many, families, hot_hubs, "hub", "id")

    def one(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    members = family.select("hub", "id", one("size_blocks").alias("block"), every("unlike_blocks").alias("query_block"))
    queries = family.where("not near").select(
        "hub", "id", every("size_blocks").alias("block"), one("unlike_blocks").alias("query_block")
    )
    blocks = (
        members.withColumns({"member": F.lit(True), "query": F.lit(False)})
        .unionByName(queries.withColumns({"member": F.lit(False), "query": F.lit(True)}))
        .groupBy("hub", "block", "query_block", "id")
        .agg(F.max("member").alias("member"), F.max("query").alias("query"))
    )
    schema = StructType([StructField(c, sets.schema["id"].dataType) for c in ("src", "dst")])
    others = blocks.join(_likely(sets, "id", many.select("id")), "id").groupBy("hub", "block", "query_block").applyInArrow(_block_links(percent), schema)
    near = first.unionByName(second).unionByName(third).where("near")
    return near.select(F.col("hub").alias("src"), F.col("id").alias("dst")).unionByName(others)


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked if their sets of distinct ``words``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100 (80 or more). Words
    are split at ASCII white space, with A-Z lower-cased; a text of fewer words
    is one shingle. Returns the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, the document's own included) and
    ``kept`` (whether that is its own). Null and empty texts have no shingles
    and no links. Rows that repeat an id share its verdict; rows without an id
    are linked with nothing and kept.
    """
    prints = materialize(
        _fingerprints(docs, words, id, text).withColumn("set", F.struct("set_a", "set_b")).drop("set_a", "set_b")
    )
    worded = prints.where("n_shingles > 0 and id is not null")
    texts = materialize(
        worded.groupBy("set")
        .agg(F.min(F.struct("id", F.col("n_shingles").cast("int").alias("size"), "signature")).alias("first"), F.count("*").alias("n"))
        .select("set", "first.*", "n")
    )
    with temporary_tables(docs.sparkSession) as keep:
        groups = connected_components(_links(docs, texts, words, percent, id, text, keep))
    sets = texts.join(groups, texts["id"] == groups["node"], "left").select(
        "set", F.coalesce("component", "id").alias("component_id")
    )
    # Copies of one text are dealt over tasks; texts without words need no group at all.
    found = join_dealt(worded.drop("signature"), sets, hot_keys(texts, "set", "n"), "set", "id")
    alone = prints.where("n_shingles = 0 or id is null").withColumn("component_id", F.col("id"))
    columns = [F.col("id").alias(id), "n_shingles", "component_id"]
    return found.select(*columns).unionByName(alone.select(*columns)).withColumn("kept", F.col(id).eqNullSafe(F.col("component_id")))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without all but the first of each near-duplicate group, with all their columns.

    Of rows that repeat an id and its text, one is kept.
    """
    verdicts = near_duplicate_groups(docs, words, percent).groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n")
    )
    special = materialize(verdicts.where("not kept or n > 1"))
    repeated = docs.join(special.where("kept").select("doc_id"), "doc_id", "left_semi")
    return docs.join(special.select("doc_id"), "doc_id", "left_anti").unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus over pairs of neighbouring words."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=2)
