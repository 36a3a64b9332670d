"""Benchmark passages in documents, by q-gram lemma filtering and banded alignment.

Every benchmark item is cut into probes that start so close together that any
passage of the stated size holds a whole one.  A region of text within
``k`` edits of a probe of ``m`` characters shares at least ``m + 1 - q (k + 1)``
of its q-grams, and the shared ones lie on diagonals (place in the text less
place in the probe) at most ``k`` apart.  Shared q-grams are therefore counted
in overlapping bands of diagonals; bands below that number cannot hold a match.
The others are verified by an edit distance that stays inside the band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import bounded_slices, column_of, ranges, texts_of

MIX = np.uint64(0x9E3779B97F4A7C15)
SKETCH_BITS = 22
PIECE = 500_000


WHITE = np.array([chr(code).isspace() for code in range(0x3001)])


def characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case with a space for each run of white space, and their places in ``text``."""
    folded = text.replace("İ", "i").lower()  # the one letter whose lower case is longer
    codes = np.frombuffer(folded.encode("utf-32-le", "surrogatepass"), np.uint32)
    white = WHITE[np.minimum(codes, 0x3001 - 1)] & (codes < 0x3001)
    kept = ~white
    kept[0:1] = True
    kept[1:] |= ~white[:-1]
    places = np.flatnonzero(kept)
    return np.where(white, np.uint32(32), codes)[places], places


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A mixed hash of the ``q`` characters from every place on."""
    if len(codes) < q:
        return np.zeros(0, np.uint64)
    out, power, length, part = None, codes.astype(np.uint64), 1, 0
    left = q
    while left:  # runs of 1, 2, 4 ... characters, joined as q's bits say
        if left & 1:
            if out is None:
                out = power
            else:
                size = len(power) - part
                out = out[:size] * np.uint64(pow(int(MIX), length, 1 << 64)) + power[part:]
            part += length
        left >>= 1
        if left:
            power = power[:-length] * np.uint64(pow(int(MIX), length, 1 << 64)) + power[length:]
            length *= 2
    out = out[:len(codes) - q + 1] * MIX
    return (out ^ (out >> np.uint64(31))) * MIX


@dataclass
class Probes:
    """Benchmark probes, which lie in order in the items' joined characters, and where each q-gram occurs there."""

    items: list
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray
    edits: np.ndarray
    need: np.ndarray
    codes: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    count: np.ndarray
    place: np.ndarray
    probe: np.ndarray
    probes: np.ndarray
    q: int

    @classmethod
    def of(cls, items: list[tuple], size: int, edit_rate: float, q: int) -> Probes:
        """Probes for passages of ``size`` characters and for whole items that are shorter."""
        rows, codes, hashes, places, begin = [], [], [], [], 0
        for number, (_, text) in enumerate(items):
            whole, _ = characters((text or "").strip())
            if len(whole) < q:
                continue
            length = min(size, len(whole))
            # The most edits at which the lemma still asks for a shared q-gram.
            edits = min(int(edit_rate * length), length // q - 1)
            # A passage's edits may all lie in one probe, so a probe allows as many and must not get too short for them.
            step = min(q, length + 1 - q * (edits + 1)) if len(whole) > size else 1
            length -= step - 1
            last = len(whole) - length
            rows += [(number, begin + start, length, edits, length + 1 - q * (edits + 1)) for start in (*range(0, last, step), last)]
            codes.append(whole)
            hashes.append(gram_hashes(whole, q))
            places.append(begin + np.arange(len(hashes[-1])))
            begin += len(whole)
        item, start, length, edits, need = np.array(rows, np.int64).reshape(-1, 5).T
        flat = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(flat, kind="stable")
        place = np.concatenate([np.zeros(0, np.int64), *places])[order]
        grams, first, count = np.unique(flat[order], return_index=True, return_counts=True)
        # The probes that hold a q-gram whole follow one another.
        probe = np.searchsorted(start + length, place + q)
        return cls([i for i, _ in items], item, start, length, edits, need, np.concatenate([*codes, np.zeros(size, np.uint32)]), grams, first, count,
                   place, probe, np.searchsorted(start, place, side="right") - probe, q)


def find_leaks(codes: np.ndarray, probes: Probes, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probe, edits and end in ``codes`` of the best match in every band that holds one."""
    none = np.zeros(0, np.int64)
    hashes = gram_hashes(codes, probes.q)
    seen = sketch[hashes >> np.uint64(64 - SKETCH_BITS)]
    # No match without enough known q-grams close together, whichever probe they belong to.
    reach = int((probes.length + probes.edits).max())
    total = np.concatenate(([0], np.cumsum(seen)))
    dense = total[np.minimum(np.arange(len(seen)) + reach, len(seen))] - total[:-1] >= int(probes.need.min())
    if not dense.any():
        return none, none, none
    starts = np.flatnonzero(dense)
    close = np.zeros(len(seen) + 1, np.int64)
    np.add.at(close, starts, 1)
    np.add.at(close, np.minimum(starts + reach, len(seen)), -1)
    places = np.flatnonzero(seen & (np.cumsum(close[:-1]) > 0))
    at = np.minimum(np.searchsorted(probes.grams, hashes[places]), len(probes.grams) - 1)
    known = probes.grams[at] == hashes[places]
    places, at = places[known], at[known]
    posting = ranges(probes.first[at], probes.count[at])
    holders = probes.probes[posting]
    probe = ranges(probes.probe[posting], holders)
    width = int(probes.edits.max()) + 1
    shift = int(probes.length.max())
    diagonal = np.repeat(np.repeat(places, probes.count[at]) - probes.place[posting], holders) + probes.start[probe] + shift
    band = diagonal // width
    bands = (len(codes) + 2 * shift) // width + 2
    # Bands are two widths wide and start every width, so any match lies whole in one.
    keys, shared = np.unique(np.concatenate((probe * bands + band, probe * bands + np.maximum(band - 1, 0))), return_counts=True)
    probe, band = keys // bands, keys % bands
    kept = shared >= probes.need[probe]
    probe, first = probe[kept], band[kept] * width - shift
    edits, end = banded_distance(codes, probes, probe, first, 2 * width)
    good = edits <= probes.edits[probe]
    return probe[good], edits[good], end[good]


def banded_distance(codes: np.ndarray, probes: Probes, probe: np.ndarray, first: np.ndarray, width: int,
                    at_once: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Least edits between each probe and the text on diagonals ``first`` to ``first + width``, and where it ends."""
    edits, end = np.zeros(len(probe), np.int64), np.zeros(len(probe), np.int64)
    slack = int(probes.edits.max())
    offset = np.arange(width + 2 * slack)
    padded = len(codes)
    text = np.concatenate((codes, [np.uint32(0xFFFFFFFF)]))  # what lies outside equals nothing
    for s in range(0, len(probe), at_once):
        which = probe[s:s + at_once]
        start = first[s:s + at_once] - slack
        row = np.zeros((len(which), len(offset)), np.int64)
        best, finish = np.full(len(which), 1 << 30), np.zeros(len(which), np.int64)
        for i in range(int(probes.length[which].max()) if len(which) else 0):
            at = start[:, None] + offset + i
            there = text[np.where((at < 0) | (at >= padded), padded, at)]
            down = np.pad(row[:, 1:], ((0, 0), (0, 1)), constant_values=1 << 20) + 1
            row = np.minimum(row + (there != probes.codes[probes.start[which] + i][:, None]), down)
            row = np.minimum.accumulate(row - offset, axis=1) + offset
            done = probes.length[which] == i + 1
            if done.any():
                least = row[done].argmin(axis=1)
                best[done] = row[done, least]
                finish[done] = start[done] + least + i + 1
        edits[s:s + at_once], end[s:s + at_once] = best, finish
    return edits, end


def _probe_sets(benchmark: DataFrame, item_col: str, item_text_col: str, probe_size: int, edit_rate: float, q: int,
                characters_at_once: int) -> Iterator[Broadcast]:
    """The benchmark's probes, sent to the tasks in sets of bounded size."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("length(text) > 0").distinct()
    sets = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // characters_at_once))
    for number in range(sets):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(sets)) == number).orderBy("item", "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Probes.of([tuple(r) for r in part], probe_size, edit_rate, q))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", probe_size: int = 100, edit_rate: float = 0.08,
                            q: int = 8, characters_at_once: int = 2_000_000) -> DataFrame:
    """Documents that hold passages of benchmark items, up to a few edits.

    Any ``probe_size`` characters in a row of an item (all of a shorter item) are
    found, wherever they start, if the text differs by at most ``edit_rate`` of
    them inserted, left out or changed; case and the kind and amount of white space
    do not count.  Shorter passages may be missed.  To this end probes up to ``q - 1``
    characters shorter are searched with as many edits.  Returns a row per
    document and item: id_col, item_id, probes (how many match), edits (of the
    best one), and first_char and last_char of the part they cover.

    Whole texts are read, long ones in overlapping pieces.  Null and empty texts
    and items hold nothing, nor do items shorter than ``q`` characters.  Rows
    that share an id are one document.  Empty tables give no rows.  The benchmark
    is sent to the tasks in sets of about ``characters_at_once``.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("length(text) > 0")
    found = None
    for probes in _probe_sets(benchmark, item_col, item_text_col, probe_size, edit_rate, q, characters_at_once):
        leaks = rows.mapInArrow(_finder(probes), "id long, item long, probes long, edits long, first_char long, last_char long")
        found = leaks if found is None else found.unionByName(leaks)
    return found.groupBy(F.col("id").alias(id_col), F.col("item").alias("item_id")).agg(
        F.sum("probes").alias("probes"), F.min("edits").alias("edits"), F.min("first_char").alias("first_char"), F.max("last_char").alias("last_char"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                      probe_size: int = 100, edit_rate: float = 0.08, q: int = 8, characters_at_once: int = 2_000_000) -> DataFrame:
    """The rows of ``documents`` without a benchmark passage, as ``find_benchmark_passages`` defines it; nothing is shuffled."""
    for probes in _probe_sets(benchmark, item_col, item_text_col, probe_size, edit_rate, q, characters_at_once):
        documents = documents.mapInArrow(_cleaner(probes, text_col), documents.schema)
    return documents


def _cleaner(shared: Broadcast, text_col: str):
    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = TextSearch(shared.value)
        for batch in bounded_slices(batches, text_col, PIECE):
            keep = np.ones(batch.num_rows, bool)
            for owner, *_ in search.matches(texts_of(batch, text_col)):
                keep[owner] = False
            yield batch.filter(pa.array(keep))

    return clean


def _finder(shared: Broadcast):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = TextSearch(shared.value)
        for batch in bounded_slices(batches, "text", PIECE):
            for owner, item, probes, edits, first, last in search.matches(texts_of(batch, "text")):
                yield pa.RecordBatch.from_arrays(
                    [column_of(batch, "id").take(pa.array(owner)), pa.array([search.probes.items[i] for i in item.tolist()], pa.int64()),
                     pa.array(probes), pa.array(edits), pa.array(first), pa.array(last)],
                    names=["id", "item", "probes", "edits", "first_char", "last_char"])

    return find


class TextSearch:
    """Finds benchmark items in a list of texts, a bounded number of characters at a time."""

    def __init__(self, probes: Probes):
        self.probes = probes
        self.sketch = np.zeros(1 << SKETCH_BITS, bool)
        self.sketch[probes.grams >> np.uint64(64 - SKETCH_BITS)] = True

    def matches(self, texts: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Row, item, matching probes, fewest edits, and first and last place of each item found."""
        if not len(self.probes.item):
            return
        group, size = [], 0
        for row, text in enumerate(texts):
            for codes, places in self._pieces(text):
                group.append((row, codes, places))
                size += len(codes)
                if size >= PIECE:
                    yield from self._search(group)
                    group, size = [], 0
        if group:
            yield from self._search(group)

    def _pieces(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Characters and places of the text, in pieces that overlap by more than a match."""
        overlap = int((self.probes.length + 2 * self.probes.edits).max())
        codes, places = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for start in range(0, len(text), PIECE):
            more, at = characters(text[start:start + PIECE])
            joins = int(len(codes) > 0 and codes[-1] == 32 == more[0])  # white space that the cut parts
            codes, places = np.concatenate((codes[-overlap:], more[joins:])), np.concatenate((places[-overlap:], at[joins:] + start))
            yield codes, places

    def _search(self, group: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
        gap = np.zeros(int(self.probes.edits.max()) + 1, np.uint32)  # too wide for a match to cross
        begins = np.cumsum([0] + [len(codes) + len(gap) for _, codes, _ in group])
        probe, edits, end = find_leaks(np.concatenate([part for _, codes, _ in group for part in (codes, gap)]), self.probes, self.sketch)
        if len(probe):
            # A match's last character lies in its text; a probe's length before it may be the text before.
            part = np.searchsorted(begins, end - 1, side="right") - 1
            place = np.maximum(end - self.probes.length[probe], begins[part])
            places = np.concatenate([part for _, _, places in group for part in (places, gap)])
            yield self._by_item(np.array([row for row, _, _ in group])[part], probe, edits, places[place], places[end - 1] + 1)

    def _by_item(self, owner: np.ndarray, probe: np.ndarray, edits: np.ndarray, place: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        keys, of = np.unique(np.stack((owner, self.probes.item[probe])), axis=1, return_inverse=True)
        first, last, least = np.full(keys.shape[1], 1 << 62), np.zeros(keys.shape[1], np.int64), np.full(keys.shape[1], 1 << 30)
        np.minimum.at(first, of, place)
        np.maximum.at(last, of, end)
        np.minimum.at(least, of, edits)
        distinct = np.unique(np.stack((of, probe)), axis=1)[0]
        return keys[0], keys[1], np.bincount(distinct, minlength=keys.shape[1]), least, first, last
