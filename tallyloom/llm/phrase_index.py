"""FM-index over the word ids of one shard of text.

Words and their order are all it needs: the Burrows-Wheeler transform of the
sequence, with the row that each symbol's occurrence leads to.  The rows of a
phrase are one interval.  A second index over the reversed sequence is kept in
step, so a phrase grows by a word on either side, and all phrases grow at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyloom.llm.batches import ranges

LOW = np.int64((1 << 32) - 1)


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Places of non-negative 31-bit ``keys`` in sorted order, equal ones as they stand."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & LOW


class Transform:
    """Rows of a cyclic sequence, sorted by their first ``depth`` symbols.

    ``leads`` gives each row the row that starts one symbol earlier.  For phrases of
    up to ``depth`` words, intervals are the same as in a full suffix order.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        order = np.arange(len(symbols))
        for step in reversed(range(depth)):
            order = order[stable_order(np.take(symbols, order + step, mode="wrap"))]
        self.first = symbols[order]
        self.leads = np.empty(len(symbols), np.int64)
        self.leads[stable_order(np.take(symbols, order - 1, mode="wrap"))] = np.arange(len(symbols))


@dataclass
class Phrases:
    """Phrases of equal length: their words, and where their rows start in both indexes."""

    words: np.ndarray  # one row a phrase
    ahead: np.ndarray
    back: np.ndarray
    count: np.ndarray

    def where(self, chosen: np.ndarray) -> Phrases:
        return Phrases(self.words[chosen], self.ahead[chosen], self.back[chosen], self.count[chosen])


class PhraseIndex:
    """Bidirectional index of word ids from 1; a 0 stands wherever a phrase can't go on.

    ``symbols`` ends with a 0.  Phrases may have up to ``depth`` words.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols, self.depth = symbols, depth

    @cached_property
    def forwards(self) -> Transform:
        return Transform(self.symbols, self.depth)

    @cached_property
    def backwards(self) -> Transform:
        return Transform(self.symbols[::-1], self.depth)

    def words(self) -> Phrases:
        ids, starts, count = np.unique(self.forwards.first, return_index=True, return_counts=True)
        return Phrases(ids[:, None], starts, starts, count).where(ids > 0)

    def longer_left(self, phrases: Phrases) -> Phrases:
        """Every phrase that has one more word before one of ``phrases``."""
        parent, word, ahead, back, count = _extend(self.forwards, phrases.ahead, phrases.back, phrases.count)
        return Phrases(np.column_stack((word, phrases.words[parent])), ahead, back, count)

    def longer_right(self, phrases: Phrases) -> Phrases:
        """Every phrase that has one more word after one of ``phrases``."""
        parent, word, back, ahead, count = _extend(self.backwards, phrases.back, phrases.ahead, phrases.count)
        return Phrases(np.column_stack((phrases.words[parent], word)), ahead, back, count)


def _extend(side: Transform, starts: np.ndarray, other: np.ndarray, count: np.ndarray):
    """Grow intervals by each symbol that occurs before their rows.

    Rows with the same symbol lead to neighbouring rows, the new interval.  In the
    other index the new intervals lie inside the old one, in symbol order.
    """
    owner = np.repeat(np.arange(len(starts)), count)
    key = np.sort(owner << 32 | side.leads[ranges(starts, count)])
    owner, row = key >> 32, key & LOW
    symbol = side.first[row]
    new = np.flatnonzero(np.concatenate((np.ones(min(len(key), 1), bool), (owner[1:] != owner[:-1]) | (symbol[1:] != symbol[:-1]))))
    size = np.diff(np.append(new, len(key)))
    parent = owner[new]
    inside = other[parent] + new - (np.cumsum(count) - count)[parent]
    real = symbol[new] > 0
    return parent[real], symbol[new][real], row[new][real], inside[real], size[real]
