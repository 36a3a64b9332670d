"""Helpers for Arrow functions that walk whole texts in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose ``column`` holds about ``max_bytes``.

    A slice passes the limit by at most its last value, so a longer value is
    a slice of its own; empty batches give nothing.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(batch.schema.get_field_index(column))
        sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        block = (np.cumsum(sizes) - sizes) // max_bytes
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1, [batch.num_rows]))
        for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield batch.slice(first, last - first)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's values; a null counts as the empty text."""
    return [text or "" for text in batch.column(batch.schema.get_field_index(column)).to_pylist()]


def column_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(column))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated positions ``start .. start + length - 1`` of every range."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)
