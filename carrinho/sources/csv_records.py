"""CSV records read by many tasks per file, line breaks inside quotes included.

Spark splits text files at line breaks, and a line break may lie inside a
quoted field. Whether it does follows from the number of quotes before it. A
first pass therefore counts the quotes of every split; from these counts
follow the splits that begin inside a field. A second pass puts lines together
to records. A record that runs on into the next split belongs to the task where
it begins, and the next task skips its rest.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrinho.session import materialize

Split = tuple[str, int, int]  # file, start and length in bytes


def _lines(spark: SparkSession, uri: str) -> DataFrame:
    place = [F.col(f"_metadata.{c}") for c in ("file_path", "file_block_start", "file_block_length")]
    return spark.read.option("lineSep", "\n").text(uri).select("value", *place)


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Split, pa.Array]]:
    """The lines of each split in order, in pieces of at most a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lines, files, starts, lengths = batch.columns
        changes = np.diff(files.dictionary_encode().indices.to_numpy()) | np.diff(starts.to_numpy())
        edges = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield (files[a].as_py(), starts[a].as_py(), lengths[a].as_py()), lines[a:b]


def _join(lines: pa.Array, starts: np.ndarray) -> pa.Array:
    """One text for each run of lines that begins at ``starts``; the last one ends with the lines."""
    if len(starts) == len(lines):
        return lines
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([*starts, len(lines)], pa.int32()), lines), "\n")


def _examine(quote: str):
    """Per split: whether its quotes are odd in number, its lines up to the first with an odd number, and its first line."""

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start, length), pieces in groupby(_by_split(batches), key=lambda piece: piece[0]):
            odd, head, first = 0, None, None
            before: list[pa.Array] = []
            for _, lines in pieces:
                if first is None:
                    first = lines[0].as_py()
                quotes = pc.count_substring(lines, quote).to_numpy() % 2
                odd ^= int(quotes.sum()) % 2
                if head is None:
                    found = np.flatnonzero(quotes)[:1]
                    before.append(lines[: found[0] + 1] if len(found) else lines)
                    if len(found):
                        head = "\n".join(line for part in before for line in part.to_pylist())
            row = {"file": file, "start": start, "length": length, "odd": odd, "head": head, "first": None if start else first}
            yield pa.RecordBatch.from_pylist([row], _EXAMINED)

    return examine


_EXAMINED = pa.schema(
    [("file", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("odd", pa.int32()), ("head", pa.string()), ("first", pa.string())]
)


def read_csv_records(spark: SparkSession, uri: str, sep: str = ",", quote: str = '"') -> tuple[DataFrame, list[list[str]]]:
    """(records, headers) of the CSV files at ``uri``, without reading any file in a single task.

    ``records`` has a row per record with its text in ``record`` and the place
    of its file's header in ``headers`` in ``layout``. Every quote must belong
    to a quoted field, where it is doubled if it is part of the text. A record
    that spans a whole split raises; so does reading the records with other
    splits than those examined first, which can happen to small files when executors
    come or go and ``spark.sql.files.minPartitionNum`` is not set. The driver
    receives one row per split that begins or ends inside a field.
    """
    lines = _lines(spark, uri)
    columns = "file string, start long, length long, odd int, head string, first string"
    splits = materialize(lines.mapInArrow(_examine(quote), columns))
    in_file = Window.partitionBy("file").orderBy("start")
    inside = F.coalesce(F.sum("odd").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    after = [F.lead(c).over(in_file).alias(f"next_{c}") for c in ("start", "head")]
    seams = splits.select("file", "start", "odd", inside.alias("inside"), *after).where("inside = 1 or odd = 1").collect()
    begin_inside = {(r["file"], r["start"]) for r in seams if r["inside"]}
    rests = {}
    for r in seams:
        if (r["inside"] + r["odd"]) % 2 and r["next_start"] is not None:
            if r["next_head"] is None:
                raise ValueError(f"{r['file']}: a record is longer than a split; raise spark.sql.files.maxPartitionBytes")
            rests[r["file"], r["start"]] = r["next_head"]
    step = splits.agg(F.max("length")).first()[0] or 1

    firsts = splits.where("start = 0").select("file", F.rtrim(F.ltrim("first", F.lit("﻿")), F.lit("\r")).alias("first"))
    known = [r["first"] for r in firsts.groupBy("first").count().orderBy(F.desc("count"), "first").collect()]
    headers = [next(csv.reader([line], delimiter=sep, quotechar=quote), []) for line in known]
    others = {r["file"]: known.index(r["first"]) for r in firsts.where(F.col("first") != known[0]).collect()} if known else {}

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start, length), pieces in groupby(_by_split(batches), key=lambda piece: piece[0]):
            if start % step or length > step:
                raise ValueError("the files are split otherwise than before; set spark.sql.files.minPartitionNum and read again")
            inside, unfinished, headed = int((file, start) in begin_inside), None, start > 0

            def rows(records: pa.Array, file=file) -> pa.RecordBatch:
                layout = np.full(len(records), others.get(file, 0), np.int32)
                return pa.record_batch([records.cast(pa.string()), pa.array(layout)], names=["record", "layout"])

            for _, some in pieces:
                quotes = pc.count_substring(some, quote).to_numpy()
                ends = inside + np.cumsum(quotes)
                starts = np.flatnonzero((ends - quotes) % 2 == 0)
                inside = int(ends[-1]) % 2
                done = []
                if unfinished is not None:
                    unfinished += "".join("\n" + line for line in some[: starts[0] if len(starts) else None].to_pylist())
                    if len(starts) or not inside:
                        done.append(pa.array([unfinished], pa.string()))
                        unfinished = None
                if len(starts):
                    records = _join(some[starts[0] :], starts - starts[0])
                    if inside:
                        unfinished, records = records[-1].as_py(), records[:-1]
                    done.append(records)
                for records in done:
                    if not headed and len(records):
                        records, headed = records[1:], True
                    yield rows(records)
            if unfinished is not None:
                rest = rests.get((file, start))
                yield rows(pa.array([unfinished if rest is None else f"{unfinished}\n{rest}"], pa.string()))

    records = lines.mapInArrow(assemble, "record string, layout int")
    return records.withColumn("record", F.rtrim("record", F.lit("\r"))).where("record != ''"), headers
