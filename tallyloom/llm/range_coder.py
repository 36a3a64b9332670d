"""Adaptive context-mixing range coder for token ids.

Ids are coded in blocks that start from the same empty model, so any block can
be read alone.  A block's model mixes three predictions of the next id:

* order 0: how often ids came so far, one count for each low id and one for
  every range of higher ones, renewed at the steps in ``RENEWALS``;
* order 1: the id that last followed the previous id;
* order 2: the id that last followed the previous two.

Orders 1 and 2 get shares of the probability, in 64ths, that follow how often
they were right so far; where they name the same id, it gets both shares.
Order 0 gets the rest.  The mixture drives an arithmetic coder: a range coder
with 64-bit state and 32-bit output, whose carries are added to earlier output.

Blocks do not depend on each other, so many are coded side by side: every
NumPy operation handles one id of each block.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 2048
FINE, SLOTS, SHARES = 512, 4096, 64
MOST = np.array([[20], [42]])  # 64ths that orders 1 and 2 may get
RENEWALS = {0, *(1 << i for i in range(11)), *range(256, BLOCK_IDS, 256)}  # often at first, then now and then
WORD, LOW_WORD = np.uint64(32), np.uint64(0xFFFFFFFF)


class _Model:
    """Mixed predictions for blocks side by side; masses add up to 1 << ``bits``."""

    def __init__(self, blocks: int, vocabulary: int):
        self.wide = 8  # a range has 1 << wide ids
        while vocabulary >> self.wide >= 1024:
            self.wide += 1
        self.bits = 18 + self.wide
        if self.bits > 31:
            raise ValueError(f"a vocabulary of {vocabulary} ids is too large")
        self.shift = FINE - (FINE >> self.wide)
        self.buckets = int(self._bucket(np.array(vocabulary - 1))) + 1
        number = np.arange(self.buckets)
        self.first = np.where(number < FINE, number, (number - self.shift) << self.wide).astype(np.uint32)
        self.scale = np.where(number < FINE, 1 << self.wide, 1).astype(np.uint32)
        self.none = np.uint32(vocabulary)
        self.rows = np.arange(blocks)
        self.bucket_at, self.slot_at = self.rows * self.buckets, self.rows * SLOTS
        self.one_at, self.two_at = self.rows * 1024, self.rows * 2048
        self.counts = np.zeros(blocks * self.buckets, np.int32)
        self.after_one = np.full(blocks * 1024, self.none, np.uint16 if vocabulary < 1 << 16 else np.uint32)
        self.after_two = np.full(blocks * 2048, self.none, np.uint16 if vocabulary < 1 << 16 else np.uint32)
        self.right = np.zeros((2, blocks), np.int32)
        self.seen = np.full((2, blocks), 2, np.int32)
        self.last = self.before = np.zeros(blocks, np.uint32)
        self.came: list[np.ndarray] = []
        self.step = 0

    def _renew(self, to_decode: bool) -> None:
        """Take the ids that came since the last time into order 0."""
        if self.came:
            at = self._bucket(np.stack(self.came)) + self.bucket_at
            self.counts += np.bincount(at.ravel(), minlength=len(self.counts)).astype(np.int32)
            self.came = []
        weights = (32 * self.counts + 1).reshape(-1, self.buckets)
        ends = np.cumsum(weights, axis=1, dtype=np.int32) * np.int32(SLOTS - self.buckets) // np.int32(32 * self.step + self.buckets)
        ends += np.arange(1, self.buckets + 1, dtype=np.int32)  # no bucket is without mass
        slots = np.diff(ends, axis=1, prepend=np.int32(0))
        self.placed = ((ends - slots) << 13 | slots).astype(np.uint32).ravel()
        if to_decode:
            number = np.broadcast_to(np.arange(self.buckets, dtype=np.uint16), slots.shape)
            self.bucket_of = np.repeat(number.ravel(), slots.ravel())

    def predict(self, to_decode: bool = False) -> None:
        """Prepare the next id's distribution."""
        if self.step in RENEWALS:
            self._renew(to_decode)
        if self.step % 16 == 0:
            self.share = (1 + (MOST - 1) * self.right // self.seen).astype(np.uint32)
        self.one = self.one_at + (self.last & 1023)
        self.two = self.two_at + ((self.last * np.uint32(31) + self.before) & 2047)
        self.guess_one, self.guess_two = self.after_one[self.one], self.after_two[self.two]
        self.has_one, self.has_two = self.guess_one != self.none, self.guess_two != self.none
        share_two = self.share[1] * self.has_two
        self.both = self.share[0] * self.has_one + share_two
        self.end_two = np.where(self.guess_one == self.guess_two, self.both, share_two)
        self.rest = SHARES - self.both

    def _mix(self, is_one, is_two, start, mass) -> tuple[np.ndarray, np.ndarray]:
        """Start and mass of ids: those of orders 1 and 2 where they are right, else those of order 0."""
        unit = self.bits - 6
        shares_start = np.where(is_two, 0, self.end_two)
        shares = np.where(is_two, self.end_two, self.both - self.end_two)
        guessed = is_one | is_two
        return (np.where(guessed, shares_start << unit, (self.both << unit) + start * self.rest),
                np.where(guessed, shares << unit, mass * self.rest))

    def _bucket(self, ids: np.ndarray) -> np.ndarray:
        return np.minimum(ids, (ids >> self.wide) + self.shift)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the mass of each block's id begins, and how much it is."""
        bucket = self._bucket(ids)
        placed = self.placed[self.bucket_at + bucket]
        mass = (placed & 8191) * self.scale[bucket]
        start = ((placed >> 13) << self.wide) + (ids - self.first[bucket]) * mass
        self.is_one, self.is_two = self.guess_one == ids, self.guess_two == ids
        return self._mix(self.is_one, self.is_two, start, mass)

    def find(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The id whose mass holds ``point``, with where that begins and how much it is."""
        unit = self.bits - 6
        share = point >> unit
        is_two = share < self.end_two
        guessed = share < self.both
        inner = np.where(guessed, 0, point - (self.both << unit)) // self.rest
        bucket = self.bucket_of[self.slot_at + (inner >> self.wide)]
        placed = self.placed[self.bucket_at + bucket]
        mass = (placed & 8191) * self.scale[bucket]
        start = (placed >> 13) << self.wide
        ahead = (inner - start) // mass
        ids = np.where(is_two, self.guess_two, np.where(guessed, self.guess_one, self.first[bucket] + ahead))
        self.is_one, self.is_two = self.guess_one == ids, self.guess_two == ids
        return ids, *self._mix(guessed & ~is_two, is_two, start + ahead * mass, mass)

    def update(self, ids: np.ndarray) -> None:
        """Learn from the ids that came; ``interval`` or ``find`` has seen them."""
        self.right[0] += self.is_one
        self.right[1] += self.is_two
        self.seen[0] += self.has_one
        self.seen[1] += self.has_two
        self.after_one[self.one] = ids
        self.after_two[self.two] = ids
        if self.step < max(RENEWALS):
            self.came.append(ids)
        self.last, self.before = ids, self.last
        self.step += 1


def encode_blocks(ids: np.ndarray, vocabulary: int) -> list[bytes]:
    """Code ``ids``, all below ``vocabulary``, in blocks of ``BLOCK_IDS``; the last may be shorter."""
    if not len(ids):
        return []
    blocks = -(-len(ids) // BLOCK_IDS)
    length = min(len(ids), BLOCK_IDS)
    table = np.zeros(blocks * length, np.uint32)
    table[:len(ids)] = ids
    model = _Model(blocks, vocabulary)
    bits = np.uint64(model.bits)
    low = np.zeros(blocks, np.uint64)
    size = np.full(blocks, np.iinfo(np.uint64).max, np.uint64)
    words = np.zeros((length + 2, blocks), np.uint64)
    used = np.zeros(blocks, np.int64)
    for column in np.ascontiguousarray(table.reshape(blocks, length).T):
        model.predict()
        start, mass = model.interval(column)
        size >>= bits
        ahead = start * size
        low += ahead
        size *= mass
        carry = low < ahead
        if carry.any():
            words[used[carry] - 1, model.rows[carry]] += np.uint64(1)
        go = np.flatnonzero(size <= LOW_WORD)
        words[used[go], go] = low[go] >> WORD
        used[go] += 1
        low[go] <<= WORD
        size[go] <<= WORD
        model.update(column)
    words[used, model.rows] = low >> WORD
    words[used + 1, model.rows] = low & LOW_WORD
    used += 2
    while len((over := np.nonzero(words > LOW_WORD))[0]):
        words[over] &= LOW_WORD
        words[over[0] - 1, over[1]] += np.uint64(1)
    by_block = np.ascontiguousarray(words[:used.max()].astype("<u4").T)
    return [by_block[i, :used[i]].tobytes() for i in range(blocks)]


def decode_blocks(payloads: list[bytes], lengths: list[int], vocabulary: int) -> list[np.ndarray]:
    """The ids of blocks that ``encode_blocks`` made, of ``lengths`` ids each."""
    if not payloads:
        return []
    blocks = len(payloads)
    by_block = np.zeros((blocks, max(map(len, payloads)) // 4 + 2), "<u4")
    for i, payload in enumerate(payloads):
        by_block[i, :len(payload) // 4] = np.frombuffer(payload, "<u4")
    words = np.ascontiguousarray(by_block.T).astype(np.uint64)
    model = _Model(blocks, vocabulary)
    bits, last_point = np.uint64(model.bits), np.uint64((1 << model.bits) - 1)
    code = words[0] << WORD | words[1]  # counted from the start of the coder's interval
    size = np.full(blocks, np.iinfo(np.uint64).max, np.uint64)
    used = np.full(blocks, 2)
    out = np.zeros((max(lengths), blocks), np.uint32)
    for step in range(len(out)):
        model.predict(to_decode=True)
        size >>= bits
        ids, start, mass = model.find(np.minimum(code // size, last_point).astype(np.uint32))
        code -= start * size
        size *= mass
        go = np.flatnonzero(size <= LOW_WORD)
        code[go] = code[go] << WORD | words[np.minimum(used[go], len(words) - 1), go]
        size[go] <<= WORD
        used[go] += 1
        model.update(ids)
        out[step] = ids
    by_block = np.ascontiguousarray(out.T)
    return [by_block[i, :n] for i, n in enumerate(lengths)]
