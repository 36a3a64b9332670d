"""Compressed token files: documents as ids, in order, readable from any block.

Layout of a file, all numbers little-endian:

* ``TOKENS3`` and a line feed, then the vocabulary size (u32);
* blocks of up to ``BLOCK_IDS`` ids: their number, the payload's bytes, and the
  CRC-32 of the ids as u32 numbers (each u32), then the payload;
* a block of no ids, which ends the blocks;
* the documents: their number (u64) and the packed bytes (u64) of a zlib stream
  with a null bit, the id (i64) and the number of ids (i64) of each.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.batches import bounded_slices, column_of, texts_of
from tallyloom.llm.files import create, locate
from tallyloom.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks
from tallyloom.llm.token_ids import encode_documents, word_encoder

MAGIC = b"TOKENS3\n"
BLOCKS_AT_ONCE = 2048


class TokenFileWriter:
    """Writes ids and documents to an open binary stream, holding a bounded number of ids."""

    def __init__(self, stream, vocabulary: int):
        self.stream, self.vocabulary = stream, vocabulary
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.documents: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        stream.write(MAGIC + struct.pack("<I", vocabulary))

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.documents.append((doc_ids.is_null().to_numpy(zero_copy_only=False), doc_ids.fill_null(0).to_numpy(zero_copy_only=False), lengths))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS * BLOCKS_AT_ONCE:
            self._write(self.held // BLOCK_IDS * BLOCK_IDS)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        for first in range(0, count, BLOCK_IDS * BLOCKS_AT_ONCE):
            part = ids[first:min(count, first + BLOCK_IDS * BLOCKS_AT_ONCE)].astype("<u4")
            for i, payload in enumerate(encode_blocks(part, self.vocabulary)):
                block = part[i * BLOCK_IDS:(i + 1) * BLOCK_IDS]
                self.stream.write(struct.pack("<III", len(block), len(payload), zlib.crc32(block.tobytes())) + payload)
        self.waiting = [ids[count:]]
        self.held = len(ids) - count

    def finish(self) -> None:
        self._write(self.held)
        null, ids, lengths = (np.concatenate(x) for x in zip(*self.documents)) if self.documents else (np.zeros(0, bool), *[np.zeros(0, np.int64)] * 2)
        packed = zlib.compress(np.packbits(null).tobytes() + ids.astype("<i8").tobytes() + lengths.astype("<i8").tobytes(), 1)
        self.stream.write(struct.pack("<III", 0, 0, 0) + struct.pack("<QQ", len(ids), len(packed)) + packed)


def read_ids(stream) -> Iterator[np.ndarray]:
    """The ids of a token file, in pieces; leaves the stream at its documents.

    A block whose checksum does not match its ids raises ``ValueError``.
    """
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    vocabulary, = struct.unpack("<I", stream.read(4))
    more = True
    while more:
        blocks = []
        while len(blocks) < BLOCKS_AT_ONCE:
            count, size, crc = struct.unpack("<III", stream.read(12))
            if not count:
                more = False
                break
            blocks.append((count, crc, stream.read(size)))
        for (_, crc, _), ids in zip(blocks, decode_blocks([b[2] for b in blocks], [b[0] for b in blocks], vocabulary)):
            if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
                raise ValueError("a block's ids do not match its checksum")
            yield ids


def read_documents(stream) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Null marks, ids and lengths of the documents, after ``read_ids`` has come to its end."""
    count, size = struct.unpack("<QQ", stream.read(16))
    raw = zlib.decompress(stream.read(size))
    numbers = np.frombuffer(raw, "<i8", offset=(count + 7) // 8)
    return np.unpackbits(np.frombuffer(raw, np.uint8, (count + 7) // 8), count=count).astype(bool), numbers[:count], numbers[count:]


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write whole documents as token files in ascending id order; returns the table of files.

    Each text's ids are closed by ``end_id``.  A null text counts as empty, a
    null id comes first, repeated ids keep all their rows.  The result has one
    row per file: path, first_id, n_documents and n_tokens.  A task that runs
    again writes a new file, and only files that this table names count.  An
    empty table gives no files.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.tokens"
        writer, first, documents, tokens = None, None, 0, 0
        for batch in bounded_slices(batches, "text"):
            ids, lengths = encode_documents(tokenizer_path, texts_of(batch, "text"), end_id)
            if writer is None:
                stream = create(path)
                writer = TokenFileWriter(stream, max(word_encoder(tokenizer_path).vocabulary, end_id + 1))
                first = column_of(batch, "id")[0].as_py()
            writer.add(column_of(batch, "id"), ids, lengths)
            documents += len(lengths)
            tokens += len(ids)
        if writer is not None:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([first], pa.int64()), pa.array([documents]), pa.array([tokens])],
                                             names=["path", "first_id", "n_documents", "n_tokens"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first(), F.xxhash64("text"))
     .mapInArrow(write, "path string, first_id long, n_documents long, n_tokens long").write.parquet(f"{folder}/files"))
    return documents.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """A digest of every document in the given token files, one task per file.

    Returns id_col, start (ids of all documents before it), n_tokens and
    ids_crc32 (CRC-32 of its ids as little-endian u32 numbers).
    """
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _digests(row["path"], row["start"])

    return (placed.repartition(max(1, files.count()))
            .mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col))


def _digests(path: str, start: int) -> pa.RecordBatch:
    """Read a file once: first its documents, then the ids, whose checksums run on from piece to piece."""
    store, inside = locate(path)
    with store.open_input_file(inside) as stream:
        at = len(MAGIC) + 4
        while True:  # over the blocks, by their sizes
            count, size, _ = struct.unpack("<III", stream.read_at(12, at))
            at += 12 + size
            if not count:
                break
        stream.seek(at)
        null, doc_ids, lengths = read_documents(stream)
        ends = np.cumsum(lengths)
        crc = np.zeros(len(lengths), np.int64)
        stream.seek(0)
        read, doc = 0, 0
        for ids in read_ids(stream):
            data = memoryview(ids.astype("<u4").tobytes())
            done = 0
            while done < len(ids):
                take = min(int(ends[doc]) - read - done, len(ids) - done)
                crc[doc] = zlib.crc32(data[4 * done:4 * (done + take)], int(crc[doc]))
                done += take
                doc += read + done == ends[doc]
            read += len(ids)
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, mask=null), pa.array(start + ends - lengths), pa.array(lengths), pa.array(crc)],
                                      names=["id", "start", "n_tokens", "ids_crc32"])
