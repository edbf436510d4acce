"""Token files with random access: directly addressable codes.

An id is cut into chunks of eight bits, lowest first. Level 0 holds the first
chunk of every id; a bitmap marks the ids that go on, and level 1 holds the
next chunk of those alone, and so on. The place of an id's next chunk is the
number of marks before its own. A directory of the marks before every block
of 512 bits gives that number from one entry and at most 64 bytes of bitmap,
so any id is read with a few small reads and nothing is decoded on the way.

A file is: the levels (chunks, bitmap, directory), an Arrow table with the id
and the first token of each document, a JSON footer with the place of each
part, the footer's length (4 bytes, little-endian) and ``DAC1``.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from carrinho.llm.batches import SLICE_BYTES, slices
from carrinho.llm.encoding import TextEncoder, tokenizer_path, with_end_ids
from carrinho.llm.storage import open_folder
from carrinho.session import materialize, new_work_dir

_MAGIC = b"DAC1"
_BLOCK_BITS = 512
_READ_TOKENS = 1 << 20
_BITS_SET = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray | None, np.ndarray | None]]:
    """(chunks, bitmap, directory) of each level; the last level has no bitmap, since no id goes on."""
    levels = []
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        chunks = (rest & 0xFF).astype(np.uint8)
        if not more.any():
            levels.append((chunks, None, None))
            return levels
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (_BLOCK_BITS // 8)))
        in_block = _BITS_SET[bitmap].reshape(-1, _BLOCK_BITS // 8).sum(1, dtype=np.uint64)
        levels.append((chunks, bitmap, np.cumsum(in_block) - in_block))
        rest = rest[more] >> 8


def token_file(ids: np.ndarray, documents: pa.Table) -> bytes:
    """The bytes of a file with these ids; ``documents`` has the columns id and first."""
    out, places = io.BytesIO(), []
    for level in encode_levels(ids):
        places.append([])
        for part in level:
            places[-1].append(None if part is None else out.tell())
            if part is not None:
                out.write(part.astype("<u8").tobytes() if part.dtype == np.uint64 else part.tobytes())
    table_at = out.tell()
    with pa.ipc.new_stream(out, documents.schema) as writer:
        writer.write_table(documents)
    footer = json.dumps({"tokens": len(ids), "levels": places, "documents": [table_at, out.tell() - table_at]}).encode()
    out.write(footer + len(footer).to_bytes(4, "little") + _MAGIC)
    return out.getvalue()


class TokenFile:
    """Reads tokens and documents of one file; takes any seekable binary file."""

    def __init__(self, file):
        self._file = file
        end = file.seek(0, io.SEEK_END)
        tail = self._read(end - 8, 8)
        if tail[4:] != _MAGIC:
            raise ValueError("not a token file")
        size = int.from_bytes(tail[:4], "little")
        footer = json.loads(self._read(end - 8 - size, size))
        self.tokens, self._levels = footer["tokens"], footer["levels"]
        self.documents = pa.ipc.open_stream(self._read(*footer["documents"])).read_all()

    def _read(self, at: int, size: int) -> bytes:
        self._file.seek(at)
        return self._file.read(size)

    def _marks_before(self, level: list[int], i: int) -> int:
        """Ids before number ``i`` of a level that go on to the next."""
        block, bit = divmod(i, _BLOCK_BITS)
        if not bit and i:  # the directory ends with the last block
            block, bit = block - 1, _BLOCK_BITS
        before = int.from_bytes(self._read(level[2] + 8 * block, 8), "little")
        bits = int.from_bytes(self._read(level[1] + block * (_BLOCK_BITS // 8), -(-bit // 8)), "little")
        return before + (bits & ((1 << bit) - 1)).bit_count()

    def token(self, i: int) -> int:
        """The id at place ``i``."""
        if not 0 <= i < self.tokens:
            raise IndexError(i)
        value = 0
        for k, level in enumerate(self._levels):
            value |= self._read(level[0] + i, 1)[0] << 8 * k
            if level[1] is None or not self._read(level[1] + i // 8, 1)[0] >> i % 8 & 1:
                break
            i = self._marks_before(level, i)
        return value

    def range(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` to before ``end``."""
        if start >= end:
            return np.zeros(0, np.uint32)
        ids = np.zeros(end - start, np.uint32)
        where = np.arange(end - start)
        for k, level in enumerate(self._levels):
            ids[where] |= np.frombuffer(self._read(level[0] + start, end - start), np.uint8).astype(np.uint32) << np.uint32(8 * k)
            if level[1] is None:
                break
            raw = np.frombuffer(self._read(level[1] + start // 8, -(-end // 8) - start // 8), np.uint8)
            more = np.unpackbits(raw, bitorder="little")[start % 8 :][: end - start].astype(bool)
            where = where[more]
            if not len(where):
                break
            start = self._marks_before(level, start)
            end = start + len(where)
        return ids


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 2,
    file_tokens: int = 8_000_000,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize all documents and write them in ascending order of id into files under ``folder``.

    Every document ends with ``end_id``; a null or empty text is that id alone,
    and null ids come first. A file is closed once it holds ``file_tokens``
    ids. Returns the manifest, in a checkpoint: ``path``, ``start`` (ids in
    the files before it) and ``n_tokens``. Files that a lost or repeated task
    left behind are not in it. An empty table gives no files.
    """
    schema = StructType(
        [StructField("path", StringType()), StructField("part", LongType()), StructField("file", LongType()), StructField("n_tokens", LongType())]
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = TextEncoder(tokenizer), TaskContext.get().partitionId()
        system, root = open_folder(folder)
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        files = size = 0

        def close() -> pa.RecordBatch:
            bases = np.cumsum([0, *[len(ids) for _, ids, _ in held]])
            first = np.concatenate([offsets[:-1] + base for (_, _, offsets), base in zip(held, bases)])
            names = pa.chunked_array([ids for ids, _, _ in held])
            table = pa.table({"id": names, "first": first})
            path = f"{root}/part-{part:05d}-{files:05d}-{uuid.uuid4().hex}.dac"
            with system.open_output_stream(path) as out:
                out.write(token_file(np.concatenate([ids for _, ids, _ in held]), table))
            uri = f"{folder.rstrip('/')}/{path.rpartition('/')[2]}"
            return pa.record_batch([[uri], [part], [files], [int(bases[-1])]], schema=arrow)

        arrow = pa.schema([("path", pa.string()), ("part", pa.int64()), ("file", pa.int64()), ("n_tokens", pa.int64())])
        system.create_dir(root, recursive=True)
        for batch in slices(batches, text, min(SLICE_BYTES, 2 * file_tokens)):
            ids, offsets = with_end_ids(*encoder.ids(batch.column(text)), end_id)
            held.append((batch.column(id), ids.astype(np.uint16) if ids.max() < 1 << 16 else ids, offsets))
            size += len(ids)
            if size >= file_tokens:
                yield close()
                held, size, files = [], 0, files + 1
        if held:
            yield close()

    ordered = docs.select(id, text).repartitionByRange(id).sortWithinPartitions(id)
    files = materialize(ordered.mapInArrow(write, schema))
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_token_files(manifest: DataFrame, id_field: StructField) -> DataFrame:
    """The documents of the files of a manifest: id, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. ``id_field`` is the id
    column's field in the table that was written.
    """
    schema = StructType([id_field, StructField("start", LongType()), StructField("ids", BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                system, at = open_folder(path)
                with system.open_input_file(at) as file:
                    tokens = TokenFile(file)
                    names = tokens.documents.column("id").combine_chunks()
                    first = np.append(tokens.documents.column("first").to_numpy(), tokens.tokens)
                    i = 0
                    while i < len(first) - 1:
                        j = max(int(np.searchsorted(first, first[i] + _READ_TOKENS, side="right")) - 1, i + 1)
                        ids = tokens.range(int(first[i]), int(first[j])).astype("<u4")
                        ends = (first[i : j + 1] - first[i]) * 4
                        yield pa.record_batch(
                            [
                                names.slice(i, j - i),
                                pa.array(first[i:j] + base),
                                pa.LargeBinaryArray.from_buffers(
                                    pa.large_binary(), j - i, [None, pa.py_buffer(ends), pa.py_buffer(ids)]
                                ).cast(pa.binary()),
                            ],
                            names=schema.names,
                        )
                        i = j

    files = manifest.select("path", "start")
    return files.repartition(max(1, files.count())).mapInArrow(read, schema)  # a task for each file


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read it back: where each document starts, its length and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    manifest = write_token_files(docs, new_work_dir(spark, "tokens"), tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(manifest, docs.schema["doc_id"]).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").cast("long").alias("ids_crc32"),
    )
