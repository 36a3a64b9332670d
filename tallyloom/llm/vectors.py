"""Vectors as exact integers, and their products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def quantise(vectors: pa.Array, scale: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer matrix of the usable vectors, by dimension.

    A component becomes ``floor(scale * x)``.  Null vectors, empty ones and those with
    null or non-finite components are left out.  Components so large that a sum of
    products might not fit in a long are an error, not rounded.
    """
    lengths = np.array([len(v) if v.is_valid else 0 for v in vectors] if vectors.null_count
                       else np.diff(vectors.offsets.to_numpy()), dtype=np.int64)
    flat = vectors.flatten()
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    out = {}
    for dim in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == dim)
        matrix = values[starts[rows][:, None] + np.arange(dim)]
        usable = np.isfinite(matrix).all(axis=1)
        most = float(int((2**62 / dim) ** 0.5))
        with np.errstate(over="ignore"):
            whole = np.floor(matrix[usable] * scale)
        if whole.size and np.abs(whole).max() > most:
            raise ValueError(f"a vector has a component beyond {most / scale:g}; its scores may not fit in 64 bits")
        out[dim] = (rows[usable], whole.astype(np.int64))
    return out


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` as exact integers; in doubles where these are exact."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    most = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
    if most < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T
