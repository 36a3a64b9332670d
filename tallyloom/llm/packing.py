"""Documents packed into training windows by Karmarkar-Karp multiway differencing.

Each task fills windows from its own documents, so nothing is shuffled.  A
document first gives whole windows; what is left of it is one piece, or a few
equal ones where it is long.  The pieces of a set of documents start as partial
partitions that hold one piece each.  The two partitions with the largest
spread merge again and again, the fullest windows of one with the emptiest of
the other, which leaves nearly equal windows.  If one still holds more than
its capacity, the set is dealt again over more windows.  Tiny pieces, such as
those of empty texts, are dealt in bundles, since each partial partition takes
memory for all windows.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import bounded_slices, column_of, ranges, texts_of
from tallyloom.llm.token_ids import encode_documents


BUNDLES_A_WINDOW = 128


def bundles(sizes: np.ndarray, tokens: int) -> np.ndarray:
    """Number, from 0, of each piece's bundle: pieces of up to ``tokens`` share bundles of less than twice that, others have their own."""
    tiny = sizes <= tokens
    bundle = np.empty(len(sizes), np.int64)
    bundle[tiny] = (np.cumsum(sizes[tiny]) - 1) // tokens
    bundle[~tiny] = np.arange(np.count_nonzero(~tiny)) + (bundle[tiny].max() + 1 if tiny.any() else 0)
    return bundle


def deal_evenly(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window, from 0, of each piece, by multiway differencing."""
    pieces = len(sizes)
    # Nodes: the pieces, then every union of two nodes that share a window.
    unions: list[tuple[int, int]] = []
    heap = []
    for piece, size in enumerate(sizes.tolist()):
        sums = np.zeros(windows, np.int64)
        nodes = np.full(windows, -1, np.int64)
        sums[-1], nodes[-1] = size, piece
        heap.append((-size if windows > 1 else 0, piece, sums, nodes))
    heapq.heapify(heap)
    order = pieces
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        sums = sums + other[::-1]
        others = others[::-1]
        both = np.flatnonzero((nodes >= 0) & (others >= 0))
        merged = np.maximum(nodes, others)
        merged[both] = pieces + len(unions) + np.arange(len(both))
        unions.extend(zip(nodes[both].tolist(), others[both].tolist()))
        by_sum = np.argsort(sums, kind="stable")
        sums = sums[by_sum]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), order, sums, merged[by_sum]))
        order += 1
    window = np.zeros(pieces + len(unions), np.int64)
    if heap:
        nodes = heap[0][3]
        window[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    for union in range(len(unions) - 1, -1, -1):
        window[list(unions[union])] = window[pieces + union]
    return window[:pieces]


def fill_windows(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Deal pieces, none above ``capacity``, over the fewest windows that differencing can keep within it."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    bundle = bundles(sizes, max(1, capacity // BUNDLES_A_WINDOW))
    together = np.bincount(bundle, sizes).astype(np.int64)
    while True:
        window = deal_evenly(together, windows)
        if np.bincount(window, together, windows).max() <= capacity:
            return window[bundle], windows
        windows += 1


def cut(lengths: np.ndarray, capacity: int, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, start and length of the pieces: whole windows first, then equal parts of at most ``piece``."""
    full = lengths // capacity
    rest = lengths - full * capacity
    parts = -(-rest // piece)
    doc = np.repeat(np.arange(len(lengths)), full + parts)
    number = ranges(np.zeros(len(lengths), np.int64), full + parts)
    whole = number < full[doc]
    nth = number - full[doc]
    edge = lambda n: full[doc] * capacity + rest[doc] * n // np.maximum(parts[doc], 1)
    start = np.where(whole, number * capacity, edge(nth))
    return doc, start, np.where(whole, capacity, edge(nth + 1) - start)


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, piece_tokens: int = 512, windows_at_once: int = 128, with_ids: bool = False) -> DataFrame:
    """Pack whole documents into windows of at most ``capacity`` tokens.

    Returns a row per piece: id_col, start (ids of its document before it),
    length, ids_crc32, doc_tokens (with the closing ``end_id``), sequence_id
    (the window), offset (where it lies there, without gaps), and with
    ``with_ids`` the ids themselves.  Each id lies in exactly one piece.

    A null or empty text is a document of ``end_id`` alone; null and repeated
    ids keep their rows; texts longer than a window fill several.  An empty
    table gives no rows.  Windows are dealt in sets of about ``windows_at_once``,
    which bounds a task's memory.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        sequence = (context.partitionId() if context else 0) << 32
        waiting, held = [], 0
        for batch in bounded_slices(batches, "text", 1 << 20):
            ids, lengths = encode_documents(tokenizer_path, texts_of(batch, "text"), end_id)
            waiting.append((column_of(batch, "id"), ids, lengths))
            held += len(ids)
            if held >= windows_at_once * capacity:
                rows, used = _packed(waiting, sequence, capacity, piece_tokens, with_ids)
                sequence += used
                waiting, held = [], 0
                yield rows
        if waiting:
            yield _packed(waiting, sequence, capacity, piece_tokens, with_ids)[0]

    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    return (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(pack, schema).withColumnRenamed("id", id_col))


def _packed(waiting: list, sequence: int, capacity: int, piece_tokens: int, with_ids: bool) -> tuple[pa.RecordBatch, int]:
    doc_ids = pa.concat_arrays([x[0] for x in waiting])
    ids = np.concatenate([x[1] for x in waiting]).astype("<u4")
    lengths = np.concatenate([x[2] for x in waiting])
    doc, start, length = cut(lengths, capacity, min(piece_tokens, capacity))
    window = np.zeros(len(doc), np.int64)
    full = length == capacity
    window[full] = np.arange(full.sum())
    used = int(full.sum())
    if not full.all():
        window[~full], more = fill_windows(length[~full], capacity)
        window[~full] += used
        used += more
    order = np.lexsort((start, doc, window))
    doc, start, length, window = doc[order], start[order], length[order], window[order]
    before = np.cumsum(length) - length
    offset = before - before[np.searchsorted(window, window)]
    first = (np.cumsum(lengths) - lengths)[doc] + start
    data = memoryview(ids.tobytes())
    crc = [zlib.crc32(data[4 * s:4 * e]) for s, e in zip(first.tolist(), (first + length).tolist())]
    columns = [doc_ids.take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(lengths[doc]),
               pa.array(sequence + window), pa.array(offset)]
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if with_ids:
        ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
        columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids[ranges(first, length)].astype(np.int32))))
        names.append("ids")
    return pa.RecordBatch.from_arrays(columns, names=names), used
