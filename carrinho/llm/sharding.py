"""Shards of near-equal bytes from a k-d tree over document metadata.

The tree splits the corpus at the byte-weighted median of the metadata
dimension that spreads widest among a node's documents, and splits the parts
again until each leaf is one shard. Documents of one source, language and
size class so lie together, and readers that want some of them open few
shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrinho.llm.numbering import number_within
from carrinho.session import materialize

_BITS = 16  # of a document's place along a dimension
_TIE_BITS = 32  # of the hash that orders documents at one place
_HISTOGRAM_ROWS = 1 << 16  # that the driver receives at a time
_TOLERANCE = 1e-4  # of a node's bytes, between its cut and the exact median


def _place(df: DataFrame, column: str) -> Column:
    """Where a value lies along its dimension, from 0 to 2**16 - 1; null lies at 0.

    Numbers lie in order of their logarithm. Other values lie at their hash,
    so that equal ones share a place.
    """
    kind = dict(df.dtypes)[column]
    if kind in ("tinyint", "smallint", "int", "bigint", "float", "double") or kind.startswith("decimal"):
        size = F.log2(F.abs(F.col(column).cast("double")) + 1) * 1024
        place = F.when(F.isnan(size), 0).otherwise(F.least(size, F.lit((1 << _BITS) - 1)))
    else:
        place = F.shiftrightunsigned(F.xxhash64(column), 64 - _BITS)
    return F.when(F.col(column).isNull(), 0).otherwise(place).cast("long")


def _cuts(rows: DataFrame, nodes: dict[int, int]) -> dict[int, tuple[str, int]]:
    """For each node, which will hold so many shards: its widest dimension and the last key left of the cut."""
    places = [c for c in rows.columns if c.startswith("_p")]
    spans = rows.groupBy("_node").agg(
        F.sum("_size").alias("size"), *[F.min(p).alias(f"{p}_low") for p in places], *[F.max(p).alias(f"{p}_high") for p in places]
    )
    search = {}
    for r in spans.where(F.col("_node").isin(list(nodes))).collect():
        wide = max(places, key=lambda p: (r[f"{p}_high"] - r[f"{p}_low"], p))
        left = r["size"] * (nodes[r["_node"]] // 2) / nodes[r["_node"]]
        low, high = r[f"{wide}_low"] << _TIE_BITS, (r[f"{wide}_high"] + 1) << _TIE_BITS
        search[r["_node"]] = {"dim": wide, "low": low, "high": high, "left": left, "slack": r["size"] * _TOLERANCE}
    done = {}
    while search:
        bins = max(8, _HISTOGRAM_ROWS // len(search))
        table = rows.sparkSession.createDataFrame(
            [(n, places.index(s["dim"]), s["low"], s["high"], -(-(s["high"] - s["low"]) // bins)) for n, s in search.items()],
            "_node long, _dim int, _low long, _high long, _width long",
        )
        key = F.element_at(F.array(*places), F.col("_dim") + 1) * (1 << _TIE_BITS) + F.col("_tie")
        counts: dict[int, list[tuple[int, int]]] = {n: [] for n in search}
        histogram = (
            rows.join(F.broadcast(table), "_node")  # a row per node at most
            .withColumn("_key", key)
            .where((F.col("_key") >= F.col("_low")) & (F.col("_key") < F.col("_high")))
            .groupBy("_node", ((F.col("_key") - F.col("_low")) / F.col("_width")).cast("long").alias("bin"), "_width")
            .agg(F.sum("_size").alias("size"))
        )
        widths = {}
        for r in histogram.collect():
            counts[r["_node"]].append((r["bin"], r["size"]))
            widths[r["_node"]] = r["_width"]
        for n, s in list(search.items()):
            end = s["low"]
            for b, size in sorted(counts[n]):
                low, high = s["low"] + b * widths[n], s["low"] + (b + 1) * widths[n]
                if size > s["left"]:  # the cut lies in this bin
                    if min(s["left"], size - s["left"]) > s["slack"] and widths[n] > 1:
                        s |= {"low": low, "high": min(high, s["high"])}
                        end = None
                    elif size - s["left"] < s["left"]:
                        end = high
                    break
                s["left"] -= size
                end = high
            if end is not None:
                done[n] = (s["dim"], end - 1)
                del search[n]
    return done


def kd_shards(
    docs: DataFrame,
    dimensions: list[str],
    id: str = "doc_id",
    text: str = "text",
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Deal all documents into shards of near-equal bytes: ``shards`` of them, or as many as hold ``target_bytes`` each.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``
    (of the UTF-8 text; 0 if null), ``shard`` from 0, and ``slot``, which
    counts the documents of a shard from 0 without gaps. A null text has no
    bytes; null metadata and null ids are values like others; repeated rows
    each get a slot. An empty table gives no rows. Documents at the same place
    are told apart by a hash, so a value that holds a third of all rows splits
    like any other. Of the corpus, only one row of numbers per document is
    read again after the first pass; the driver receives histograms of fixed
    size.
    """
    places = {f"_p{i}": _place(docs, c) for i, c in enumerate(dimensions)}
    rows = materialize(
        docs.select(
            F.col(id).alias("_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("_size"),
            F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).cast("long").alias("_crc"),
            F.lit(0).cast("long").alias("_node"),
            F.shiftrightunsigned(F.xxhash64(id, text), 64 - _TIE_BITS).alias("_tie"),
            *[p.alias(name) for name, p in places.items()],
        )
    )
    total = rows.agg(F.count("*"), F.sum("_size")).first()
    if shards is None:
        shards = max(1, math.ceil((total[1] or 0) / target_bytes))
    # A node is named by its first shard.
    nodes = {0: shards}
    while any(k > 1 for k in nodes.values()):
        split = {n: k for n, k in nodes.items() if k > 1}
        cuts = _cuts(rows, split)
        nodes = {n: k for n, k in nodes.items() if k == 1} | {
            m: c for n, k in split.items() for m, c in ((n, k // 2), (n + k // 2, k - k // 2)) if n in cuts
        }
        if not cuts:
            break
        names = list(places)
        table = rows.sparkSession.createDataFrame(
            [(n, names.index(dim), last, n + split[n] // 2) for n, (dim, last) in cuts.items()],
            "_node long, _dim int, _last long, _right long",
        )
        key = F.element_at(F.array(*names), F.col("_dim") + 1) * (1 << _TIE_BITS) + F.col("_tie")
        node = F.when(key > F.col("_last"), F.col("_right")).otherwise(F.col("_node"))
        rows = materialize(
            rows.join(F.broadcast(table), "_node", "left").withColumn("_node", node).drop("_dim", "_last", "_right")
        )
    numbered = number_within(rows, "_node", ["_tie", "_id"], "_slot", total[0])
    return numbered.select(
        F.col("_id").alias(id),
        F.col("_size").alias("size"),
        F.col("_crc").alias("text_crc32"),
        F.col("_node").cast("int").alias("shard"),
        F.col("_slot").cast("long").alias("slot"),
    )


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id: str = "doc_id") -> None:
    """Write the documents as Parquet, one folder ``shard=<n>`` per shard; ids must be unique."""
    docs.join(shards.select(id, "shard"), id).write.partitionBy("shard").parquet(path)


def balanced_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in 16 shards of near-equal bytes, split along language, source and text size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    shards = kd_shards(docs, ["lang", "source", "n_chars"], shards=16)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
