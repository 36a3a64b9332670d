"""WARC archives as a Spark data source, and pages archived without repeated payloads.

``spark.read.format("warc")`` plans partitions of whole files, takes filters on
the header columns down to the records, and reads each record's headers first:
the payload of a record that a filter drops, or that the option
``payload=false`` leaves out, is never decompressed.

Files hold one gzip member per record.  The member's extra field ``sl`` states
its packed length, which lets a reader step over it; archives without that
field, and plain ones, are read as well, but their records are decompressed
to find where they end.

A file that ends inside a record, or a payload that does not match its record's
checksum, is an error.  Payloads that are not decompressed are not checked.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)

from tallyloom.llm.batches import bounded_slices
from tallyloom.llm.files import create, locate
from tallyloom.llm.joins import join_hot

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]
HEADER_OF = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
             "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


def record_bytes(row: dict) -> bytes:
    """One record; a revisit keeps the HTTP headers, which state the payload's length, but no payload."""
    payload = row["payload"] or b""
    length = len(payload) if row["payload_length"] is None else row["payload_length"]
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", row["date"]),
               ("WARC-Target-URI", row["target_uri"]), ("WARC-Payload-Digest", row["payload_digest"]),
               ("WARC-Refers-To", row["refers_to"] and f"<{row['refers_to']}>"), ("WARC-Profile", REVISIT_PROFILE if revisit else None),
               ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in headers if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + END


def packed_member(data: bytes, level: int = 5) -> bytes:
    """A gzip member that states its packed and plain length in the extra field ``sl``."""
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    tail = struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    if len(body) + 32 >= 1 << 32:
        return b"\x1f\x8b\x08\x00\0\0\0\0\0\xff" + body + tail
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, len(body) + 32, len(data) & 0xFFFFFFFF) + body + tail


class _Source:
    """A stream whose unread bytes can be put back."""

    def __init__(self, stream):
        self.stream, self.rest = stream, b""

    def read(self, size: int) -> bytes:
        while len(self.rest) < size and (data := self.stream.read(max(size - len(self.rest), 1 << 20))):
            self.rest += data
        out, self.rest = self.rest[:size], self.rest[size:]
        return out

    def back(self, data: bytes) -> None:
        self.rest = data + self.rest


class DamagedArchive(ValueError):
    """A record is cut off or differs from its checksum."""


class _Record:
    """A record's bytes, decompressed only as far as asked for.

    ``tail`` holds the checksum and length that the whole must match.
    """

    def __init__(self, inflate, packed: bytes, tail: bytes = b""):
        self.inflate, self.packed, self.tail, self.plain, self.more = inflate, packed, tail, b"", True

    def until(self, mark: bytes, start: int) -> int:
        """Where the first ``mark`` after ``start`` ends, or -1."""
        while (at := self.plain.find(mark, start)) < 0 and self.more:
            self._unpack(8192)
        return at + len(mark) if at >= 0 else -1

    def all(self) -> bytes:
        while self.more:
            self._unpack(0)
        if self.tail and self.tail != struct.pack("<II", zlib.crc32(self.plain), len(self.plain) & 0xFFFFFFFF):
            raise DamagedArchive("a record differs from its checksum")
        return self.plain

    def _unpack(self, size: int) -> None:
        if self.inflate is None:
            self.plain, self.more = self.plain + self.packed, False
            return
        data = self.inflate.decompress(self.packed, size)
        self.plain += data
        self.packed = self.inflate.unconsumed_tail
        self.more = not self.inflate.eof and bool(data or self.packed)


def _records(source: _Source) -> Iterator[_Record]:
    while start := source.read(24):
        if start[:2] != b"\x1f\x8b":
            if not start.strip():
                continue
            source.back(start)
            yield _plain_record(source)
        elif start[3:4] == b"\x04" and start[10:16] == b"\x0c\x00sl\x08\x00" and len(start) == 24:
            length = struct.unpack("<I", start[16:20])[0] - 24
            packed = source.read(max(length, 0))
            if len(packed) < max(length, 8):
                raise DamagedArchive("the file ends inside a record")
            yield _Record(zlib.decompressobj(-15), packed[:-8], packed[-8:])
        else:
            source.back(start)
            inflate, plain = zlib.decompressobj(31), []
            while not inflate.eof and (data := source.read(1 << 16)):
                plain.append(inflate.decompress(data))
            if not inflate.eof:
                raise DamagedArchive("the file ends inside a record")
            source.back(inflate.unused_data)
            yield _Record(None, b"".join(plain))


def _plain_record(source: _Source) -> _Record:
    head = b""
    while END not in head and (data := source.read(4096)):
        head += data
    if END not in head:
        raise DamagedArchive("a record without headers")
    at = head.find(END) + len(END)
    length = int(_headers(head[:at]).get("content-length", 0))
    end = at + length + len(END)
    source.back(head[end:])
    record = head[:end] + source.read(max(0, end - len(head)))
    if len(record) < at + length:
        raise DamagedArchive("the file ends inside a record")
    return _Record(None, record)


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


@dataclass
class _Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() != "false"
        self.most = int(options.get("partitionBytes", 64 << 20))
        self.wanted: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for each in filters:
            if isinstance(each, (EqualTo, In, IsNotNull, StringStartsWith)) and each.attribute[0] in HEADER_OF:
                self.wanted.append(each)
            else:
                yield each

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        store, root = locate(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True)) if store.get_file_info(root).type == fs.FileType.Directory else [store.get_file_info(root)]
        committed = [x.path for x in found if x.base_name.startswith("_written-")]
        if committed:  # files that a failed task left behind are not in these lists
            named = {name for path in committed for name in json.loads(store.open_input_stream(path).read())}
            found = [x for x in found if x.base_name in named]
        parts, size = [], self.most
        for info in sorted((x for x in found if x.base_name.endswith((".warc", ".warc.gz"))), key=lambda x: x.path):
            if size + info.size > self.most:
                parts.append(_Files([]))
                size = 0
            parts[-1].paths.append(info.path)
            size += info.size
        return parts or [_Files([])]

    def _passes(self, row: dict) -> bool:
        for each in self.wanted:
            value = row[each.attribute[0]]
            if (value is None or isinstance(each, EqualTo) and value != each.value or isinstance(each, In) and value not in each.value
                    or isinstance(each, StringStartsWith) and not value.startswith(each.value)):
                return False
        return True

    def read(self, partition: _Files) -> Iterator[tuple]:
        store, _ = locate(self.path)
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as stream:
                for record in _records(_Source(stream)):
                    head = record.until(END, 0)
                    if head < 0:
                        raise DamagedArchive(f"a record without headers in {path}")
                    headers = _headers(record.plain[:head])
                    row = {name: headers.get(header) for name, header in HEADER_OF.items()}
                    row |= {name: row[name] and row[name].strip("<>") for name in ("record_id", "refers_to")}
                    if self._passes(row):
                        yield self._row(row, headers, record, head)

    def _row(self, row: dict, headers: dict, record: _Record, head: int) -> tuple:
        start, length = head, int(headers.get("content-length", 0))
        if headers.get("content-type", "").startswith("application/http") and (end := record.until(END, head)) > 0:
            start, length = end, length - (end - head)
            if row["record_type"] == "revisit":
                length = int(_headers(record.plain[head:end]).get("content-length", 0))
        wanted = self.payload and row["record_type"] != "revisit"
        payload = record.all()[start:start + length] if wanted else None
        return (*row.values(), length, payload)


class WarcWriter(DataSourceArrowWriter):
    """Writes a file per task; a list of the files is added once all tasks are done."""

    def __init__(self, options):
        self.folder = options["path"].rstrip("/")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        name, stream = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in bounded_slices(iterator, "payload"):
            stream = stream or create(f"{self.folder}/{name}")
            for row in batch.to_pylist():
                stream.write(packed_member(record_bytes(row)))
        if stream:
            stream.close()
        return _Written(name if stream else None)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        with create(f"{self.folder}/_written-{uuid.uuid4().hex}.json") as stream:
            stream.write(json.dumps([m.name for m in messages if m and m.name]).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Files of an aborted write stay unlisted, so no reader sees them."""


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make ``warc`` known to the session, with filters handed to the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", least_bytes: int = 0) -> None:
    """Write a WARC record per page into ``folder``, each payload once.

    Of pages whose payloads are equal and hold at least ``least_bytes``, the one
    with the smallest id is a response and the others are revisits that refer to
    it.  A null payload counts as empty.  Rows that repeat the smallest id are
    responses too; a null id is never the smallest unless all are null.
    ``date`` (as in 2026-01-31T00:00:00Z) is stamped on every record.  An empty
    table gives an archive without records.
    """
    spark = pages.sparkSession
    register(spark)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload")).withColumn("sha1", F.sha1("payload"))
    first = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("n"))
             .where("n > 1 and first is not null").select("sha1", "first"))
    # The digest in base 32: 40 hexadecimal digits are 32 groups of five bits.
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("none")))
    records = join_hot(rows, first, ["sha1"], "left").select(
        name(F.col("id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(date).alias("date"), F.when(revisit, name(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), _base32("sha1")).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"))
    records.write.format("warc").mode("append").save(folder)


def _base32(hex_col: str):
    digits = [F.conv(F.substring(hex_col, i, 5), 16, 32) for i in range(1, 41, 5)]
    return F.translate(F.concat(*[F.lpad(d, 4, "0") for d in digits]), "0123456789ABCDEFGHIJKLMNOPQRSTUV", base64.b32encode(
        b"".join(int("".join(f"{n:05b}" for n in range(i, i + 8)), 2).to_bytes(5, "big") for i in range(0, 32, 8))).decode())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive's headers say of each page; no payload is decoded.

    Returns page_id, payload_bytes, payload_digest (SHA-1 in base 32),
    record_type and refers_to (the page that a revisit repeats).
    """
    register(spark)
    records = spark.read.format("warc").option("payload", "false").load(folder)
    page = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as long)")
    return (records.where(F.col("record_type").isin("response", "revisit"))
            .select(page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
                    F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")))
