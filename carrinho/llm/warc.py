"""WARC archives of web pages: a writer, and a Spark data source that reads them.

Each record is a gzip member of its own. Its header names the member's
compressed length in an ``sl`` field, so a reader that does not want the
record, or only its headers, goes on to the next without inflating the rest.
Archives of other writers, with or without gzip, are read too.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith

from carrinho.llm.batches import slices
from carrinho.llm.hot_keys import hot_keys, join_dealt
from carrinho.llm.storage import open_folder
from carrinho.session import materialize, new_work_dir

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_LIST = "_files"  # of the archives in a folder, left by the writer
_CHUNK = 1 << 16
_PARTITION_BYTES = 64 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
    ]
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member with its own length in an extra field."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = 10 + 2 + 12 + len(body) + 8
    extra = struct.pack("<H2sHII", 12, b"sl", 8, size, len(record) & 0xFFFFFFFF)
    tail = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff" + extra + body + tail


def _revisits(rows: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of the payloads that a page of a larger id has too."""
    digests = materialize(rows.where(F.octet_length("html") >= min_bytes).select("page_id", "digest"))
    pages = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    shared = materialize(pages.where("first < refers_to").drop("first"))
    dealt = join_dealt(digests, shared, hot_keys(shared, "digest", "n"), "digest", "page_id")
    return dealt.where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_warc(
    pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", file_bytes: int = 32 << 20
) -> None:
    """Archive the columns page_id, url and html of ``pages`` in a new folder.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest id is stored and the others become revisits of it; shorter
    payloads are always stored. A null html is an empty payload and a null url
    an empty address. Every row becomes one record: rows that repeat an id are
    archived each, those of the largest id in full, as are rows without an id.
    """

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        part, out, name = TaskContext.get().partitionId(), None, ""
        for batch in slices(batches, "html"):
            for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"part-{part:05d}-{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                refers_to = None if refers_to is None else str(refers_to)
                out.write(_member(_record(str(page), url or "", (html or "").encode(), refers_to, date)))
                if out.tell() >= file_bytes:
                    out.close()
                    out = None
                    yield pa.record_batch([[name]], names=["value"])
        if out is not None:
            out.close()
            yield pa.record_batch([[name]], names=["value"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    rows = rows.join(_revisits(rows, min_bytes), ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    # Only files that this list names count, not those of lost or repeated tasks.
    rows.mapInArrow(archive, "value string").write.text(f"{folder.rstrip('/')}/{_LIST}")


@dataclass
class _Files(InputPartition):
    paths: list[str]


class _Member:
    """One record at the current place of a file: bytes as they are needed, and a way past the rest."""

    def __init__(self, file):
        self._file, self._start = file, file.tell()
        start = file.read(24)
        self.gzip = start[:2] == b"\x1f\x8b"
        self._size = None
        if self.gzip and len(start) == 24 and start[3] & 4 and start[12:16] == b"sl\x08\x00":
            self._size = struct.unpack("<I", start[16:20])[0]
        self._inflate = zlib.decompressobj(31) if self.gzip else None
        self._raw, self.data = start, b""
        self.more()

    def more(self) -> bool:
        """Read on; False at the end of the member or file."""
        if self._inflate is not None and self._inflate.eof:
            return False
        raw = self._raw or self._file.read(_CHUNK)
        self._raw = b""
        if not raw:
            return False
        self.data += self._inflate.decompress(raw) if self._inflate is not None else raw
        return True

    def until(self, mark: bytes, start: int = 0) -> int:
        """Where ``mark`` ends in the data; -1 if the member ends first."""
        while (at := self.data.find(mark, start)) < 0:
            if not self.more():
                return -1
        return at + len(mark)

    def take(self, size: int) -> bytes:
        parts, have = [self.data], len(self.data)
        while have < size:
            self.data = b""
            if not self.more():
                break
            parts.append(self.data)
            have += len(self.data)
        self.data = b"".join(parts)
        return self.data[:size]

    def leave(self, size: int) -> None:
        """Go to the next record; this one has ``size`` bytes."""
        if not self.gzip:
            self._file.seek(self._start + size)
        elif self._size:
            self._file.seek(self._start + self._size)
        else:
            while not self._inflate.eof:
                self.data = b""
                if not self.more():
                    return
            self._file.seek(self._file.tell() - len(self._inflate.unused_data))


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def read_records(file, wanted: Callable[[dict], bool] = lambda r: True, payload: bool = True) -> Iterator[dict]:
    """The records of an archive, as rows of SCHEMA. Payloads are inflated only for records that are ``wanted``."""
    end = file.seek(0, io.SEEK_END)
    file.seek(0)
    while file.tell() < end:
        member = _Member(file)
        head_end = member.until(b"\r\n\r\n")
        if head_end < 0:
            if member.data.strip():
                raise ValueError("truncated WARC record")
            return
        fields = _fields(member.data[:head_end])
        size = int(fields.get("content-length", 0))
        row = {column: fields.get(header) for column, header in _HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column].strip("<>") if row[column] else None
        if row["payload_digest"]:
            row["payload_digest"] = row["payload_digest"].removeprefix("sha1:")
        if wanted(row):
            body = head_end
            row["payload_bytes"], row["payload"] = size, None
            if fields.get("content-type", "").startswith("application/http"):
                body = member.until(b"\r\n\r\n", head_end)
                body = body if 0 <= body <= head_end + size else head_end + size
                http = _fields(member.data[head_end:body])
                row["payload_bytes"] = int(http.get("content-length", head_end + size - body))
            if payload and row["record_type"] != "revisit":
                row["payload"] = member.take(head_end + size)[body:]
                row["payload_bytes"] = len(row["payload"])
            yield row
        member.leave(head_end + size + 4)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._payload = options.get("payload", "true").lower() == "true"
        self._filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over the conditions on headers; Spark checks the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                self._filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """Whole archives, small ones together."""
        system, root = open_folder(self._path)
        listed = system.get_file_info(f"{root}/{_LIST}")
        if listed.type == fs.FileType.Directory:
            names = []
            for info in system.get_file_info(fs.FileSelector(listed.path)):
                if info.base_name.startswith("part-"):
                    with system.open_input_stream(info.path, compression=None) as file:
                        names += file.read().decode().split()
            found = system.get_file_info([f"{root}/{n}" for n in sorted(names)])
        elif system.get_file_info(root).type == fs.FileType.File:
            found = [system.get_file_info(root)]
        else:
            found = [i for i in system.get_file_info(fs.FileSelector(root, recursive=True)) if i.path.endswith((".warc", ".warc.gz"))]
        parts, size = [_Files([])], 0
        for info in sorted(found, key=lambda i: i.path):
            if size and size + info.size > _PARTITION_BYTES:
                parts.append(_Files([]))
                size = 0
            parts[-1].paths.append(info.path)
            size += info.size
        return parts

    def _wanted(self, row: dict) -> bool:
        for f in self._filters:
            value = row[f.attribute[0]]
            if value is None:
                return False
            if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
            if isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [*[(c, pa.string()) for c in _HEADERS], ("payload_bytes", pa.int64()), ("payload", pa.binary())]
        )
        system, _ = open_folder(self._path)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for row in read_records(file, self._wanted, self._payload):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder_or_file)``; the option ``payload=false`` leaves payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archives under ``path``. Turns on filter pushdown to Python sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def page_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, each distinct payload once, and list the records as read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = new_work_dir(spark, "warc")
    write_warc(pages, folder)
    page = lambda c: F.substring_index(c, ":", -1).cast(pages.schema["page_id"].dataType)
    return read_warc(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
