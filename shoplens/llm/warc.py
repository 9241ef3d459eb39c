"""WARC archives as a Spark data source, ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Every record is its own gzip member that notes its compressed length in the "sl" extra field. The
reader inflates a record's headers, tests the pushed filters on them, and steps over the rest of the
member unless the payload is asked for. Archives of other writers, compressed or not, work too; members
without a noted length are inflated to find their end.

Reader columns: record_id, record_type, target_uri, date, payload_digest (with "sha1:"), payload_bytes,
refers_to, payload. Option ``payload`` (default "false") says whether payloads are decoded; without it
the column is null. Writer columns: the same without date; payload_digest may be given as hexadecimal
SHA-1. Options ``date`` (for all records) and ``file_bytes`` (archives are closed at about that size).
"""

from __future__ import annotations

import base64
import json
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "payload_bytes long, refers_to string, payload binary")
#: Columns whose value is one header, on which filters are tested before anything else is decoded.
HEADER = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
          "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
SUFFIXES = (".warc.gz", ".warc")
PARTITION_BYTES = 64 << 20
END = b"\r\n\r\n"


# ---- writing -----------------------------------------------------------------


def gzip_member(data: bytes) -> bytes:
    """One gzip member whose extra field "sl" holds its compressed and uncompressed length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    total = 24 + len(body) + 8
    noted = b"".join(n.to_bytes(4, "little") if n < 1 << 32 else bytes(4) for n in (total, len(data)))
    return b"".join([b"\x1f\x8b\x08\x04", bytes(5), b"\xff", (12).to_bytes(2, "little"), b"sl", (8).to_bytes(2, "little"),
                     noted, body, zlib.crc32(data).to_bytes(4, "little"), (len(data) & 0xFFFFFFFF).to_bytes(4, "little")])


def _one_line(value: str) -> str:
    """Header values hold no control characters; those of a URL are percent-encoded."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def record_bytes(row: dict, date: str) -> bytes:
    """A response or revisit record. A revisit keeps the HTTP header but no payload."""
    payload = (row.get("payload") or b"") if row["record_type"] != "revisit" else b""
    length = row["payload_bytes"] if row.get("payload_bytes") is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    digest = row.get("payload_digest")
    if digest and len(digest) == 40:
        digest = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": date,
               "WARC-Target-URI": row.get("target_uri"), "WARC-Payload-Digest": digest,
               "WARC-Refers-To": row.get("refers_to"),
               "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
               if row["record_type"] == "revisit" else None,
               "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(http) + len(payload))}
    lines = [f"{name}: {_one_line(value)}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode("utf-8", "replace") + END + http + payload + END


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Every task attempt writes files of its own; only those of the attempts that Spark commits are listed."""

    def __init__(self, path: str, date: str, file_bytes: int):
        self.path, self.date, self.file_bytes = path, date, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        files, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    files.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
                size += out.write(member := gzip_member(record_bytes(row, self.date))) or len(member)
                if size >= self.file_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/_committed-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([name for m in messages if m for name in m.files]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for name in (name for m in messages if m for name in m.files):
            store.delete_file(f"{folder}/{name}")


# ---- reading -----------------------------------------------------------------


class Window:
    """Random reads from a file through one buffered stretch of it."""

    def __init__(self, file: pa.NativeFile, step: int = 1 << 20):
        self.file, self.size, self.step = file, file.size(), step
        self.start, self.data = 0, b""

    def read(self, at: int, n: int) -> bytes:
        if not self.start <= at or at + n > self.start + len(self.data):
            self.start, self.data = at, self.file.read_at(max(n, self.step), at)
        return self.data[at - self.start:at - self.start + n]


class Record:
    """A record that begins at ``at``, inflated as far as its content is asked for."""

    def __init__(self, window: Window, at: int):
        self.window, self.at, self.next, self.data = window, at, at, bytearray()
        lead = window.read(at, 24)
        self.inflate = zlib.decompressobj(31) if lead[:2] == b"\x1f\x8b" else None
        self.noted = int.from_bytes(lead[16:20], "little") if lead[3:4] == b"\x04" and lead[12:14] == b"sl" else 0

    def more(self, n: int = 4096) -> bool:
        """Take in another stretch of the file; False at the record's or the file's end."""
        if self.inflate is not None and self.inflate.eof or self.next >= self.window.size:
            return False
        chunk = self.window.read(self.next, n)
        self.next += len(chunk)
        self.data += self.inflate.decompress(chunk) if self.inflate is not None else chunk
        return True

    def until(self, mark: bytes, start: int = 0) -> int:
        """Position after ``mark``, or -1."""
        while (found := self.data.find(mark, start)) < 0:
            if not self.more():
                return -1
        return found + len(mark)

    def upto(self, end: int) -> None:
        while len(self.data) < end and self.more(max(4096, min(1 << 20, end - len(self.data)))):
            pass

    def end(self, content_end: int) -> int:
        """Where the next record begins."""
        if self.inflate is None:
            return self.at + content_end + len(END)
        if self.noted:
            return self.at + self.noted
        while self.more(1 << 16):
            self.data.clear()
        return self.next - len(self.inflate.unused_data)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if v}


def read_records(window: Window, wanted: Callable[[dict], bool], payload: bool) -> Iterator[tuple]:
    """Rows of one archive, in the order of SCHEMA. Content is decoded only for records that are wanted."""
    at = 0
    while at < window.size:
        record = Record(window, at)
        head = record.until(END)
        if head < 0:
            if bytes(record.data).strip():
                raise ValueError(f"no record header at byte {at}")
            return
        headers = _headers(bytes(record.data[:head]))
        content_end = head + int(headers.get("content-length", 0))
        if wanted(headers):
            start, length = head, content_end - head
            if headers.get("content-type", "").startswith("application/http"):
                record.upto(min(content_end, head + 4096))
                http = record.until(END, head)
                if 0 < http <= content_end:
                    start, length = http, content_end - http
                    if headers.get("warc-type") == "revisit":
                        length = int(_headers(bytes(record.data[head:http])).get("content-length", length))
            body = None
            if payload and headers.get("warc-type") != "revisit":
                record.upto(content_end)
                body = bytes(record.data[start:content_end])
            yield (*(headers.get(HEADER[c]) for c in ("record_id", "record_type", "target_uri", "date", "payload_digest")),
                   length, headers.get("warc-refers-to"), body)
        at = record.end(content_end)


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.tests = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:  # noqa: N802 (name set by Spark)
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)) and f.attribute[0] in HEADER:
                self.tests.append(f)
            else:
                yield f

    def wanted(self, headers: dict[str, str]) -> bool:
        for f in self.tests:
            value = headers.get(HEADER[f.attribute[0]])
            if value is None or isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value \
                    or isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def partitions(self) -> list[Files]:
        """Archives in groups of about 64 MB, the largest first. A folder written here holds lists of its files."""
        store, folder = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(folder)
        found = [info] if info.is_file else store.get_file_info(fs.FileSelector(folder))
        lists = [f for f in found if f.base_name.startswith("_committed-")]
        if lists:
            named = set()
            for f in lists:
                with store.open_input_stream(f.path) as part:
                    named.update(json.loads(part.read()))
            found = [f for f in found if f.base_name in named]
        groups: list[Files] = []
        room = 0
        for f in sorted((f for f in found if f.is_file and f.base_name.endswith(SUFFIXES)), key=lambda f: (-f.size, f.path)):
            if f.size > room:
                groups.append(Files([]))
                room = PARTITION_BYTES
            groups[-1].names.append(f.path)
            room -= f.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
        names = [c.split()[0] for c in SCHEMA.split(", ")]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for name in partition.names:
            with store.open_input_file(name) as file:
                rows, size = [], 0
                for row in read_records(Window(file), self.wanted, self.payload):
                    rows.append(row)
                    size += len(row[-1] or b"") + 200
                    if size > 8 << 20:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)


class WarcSource(DataSource):
    """The data source behind ``format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def _path(self) -> str:
        path = self.options["path"]
        return path if "://" in path or path.startswith("file:") else "file://" + path

    def reader(self, schema) -> WarcReader:
        return WarcReader(self._path(), self.options.get("payload", "false").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self._path(), self.options.get("date", "1970-01-01T00:00:00Z"),
                          int(self.options.get("file_bytes", PARTITION_BYTES)))


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let Spark hand its filters to the reader."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


# ---- web pages ---------------------------------------------------------------


def page_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """A record per page (page_id, url, html): the smallest page_id of equal payloads responds, others revisit it.

    Payloads under ``min_revisit_bytes`` all respond. A null html counts as empty; a null url leaves the
    header out. Repeated rows give repeated records. The first page per digest is aggregated before the
    join, and Spark may split the join of a payload that many pages share.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string").alias("target_uri"),
                        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("payload_digest", F.sha1("payload"))
    first = rows.groupBy("payload_digest").agg(F.min("page_id").alias("_first"))
    rows = rows.join(first, "payload_digest").withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    later = F.coalesce(F.col("page_id") > F.col("_first"), F.lit(False))  # a page without page_id responds
    again = later & (F.col("payload_bytes") >= min_revisit_bytes)

    def record(page):
        return F.concat(F.lit("<urn:page:"), page, F.lit(">"))

    return rows.select(record(F.col("page_id")).alias("record_id"),
                       F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
                       F.when(~again, F.col("payload")).alias("payload"), "payload_bytes", "payload_digest",
                       F.when(again, record(F.col("_first"))).alias("refers_to"))


def page_of(record_id):
    """The page_id in a record's id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
