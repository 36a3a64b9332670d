"""Delete every byte that lies in a long string which occurs more than once.

A string of ``length`` bytes is a window.  Texts are cut into runs of
neighbouring windows that share their smallest 64-byte gram, so equal windows
always lie in runs of the same gram, wherever they stand.

* Runs that are equal as a whole are counted, not compared: all their windows repeat.
* Different runs of one gram, and those in which it recurs, meet in one task, each text once, where a suffix
  array finds the windows that they share.
* The runs of a gram with very many of them, such as one in a passage that
  countless documents quote, are dealt to parts.  Each part goes through a suffix
  array of its own.  The windows that it leaves open form cells of neighbours with
  a common core, and only those whose core another part has too are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import bounded_slices, column_of, ranges
from tallyloom.llm.joins import join_hot
from tallyloom.llm.suffix_groups import window_classes
from tallyloom.session import run_folder

GRAM = 64
BLOCK = 1 << 15
RUNS_A_GRAM = 512
SORTED_BYTES = 1 << 18
CELL = 8  # windows that share a core, at most
PLACE_BITS = np.uint64(17)
FACTOR = 0x9E3779B97F4A7C15
SPANS = "array<struct<first:long,length:long>>"
BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def remove_repeated_bytes(documents: DataFrame, length: int = 200, text_col: str = "text", id_col: str | None = None) -> DataFrame:
    """Find and remove the bytes of strings of ``length`` bytes that start anywhere else too.

    Returns every row of ``documents`` as ``row``, with ``kept`` (the UTF-8 bytes
    that stay, joined) and ``removed`` (maximal removed runs in ascending order:
    first, length).  All copies go, the first one included; overlapping copies
    within a text count, and strings do not cross rows.  A null text counts as
    empty.  Repeated rows are copies of each other.  ``length`` is at least 64.
    An empty table gives no rows.

    Rows are told apart by ``id_col`` if it holds a different whole number in each.  Otherwise
    they are numbered, and the numbered table is written to the shared folder.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    spark = documents.sparkSession
    folder = run_folder(spark, "repeated-bytes")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    if id_col and _tells_rows_apart(documents, id_col):
        rows = documents.select(F.col(id_col).cast("long").alias("at"), F.struct("*").alias("row"))
    else:  # numbers must not change when a task runs again, so they are written with the rows
        rows = written(documents.select(F.monotonically_increasing_id().alias("at"), F.struct("*").alias("row")), "rows")
    texts = rows.select("at", F.coalesce(F.col("row")[text_col], F.lit("")).cast("binary").alias("text"))
    runs = written(texts.where(F.length("text") >= length).mapInArrow(
        lambda batches: _cut(batches, length), "at long, first int, windows int, gram long, digest long, recurs boolean"), "runs")

    # first() takes all its values from one row, so they name the place of one copy.
    distinct = runs.groupBy("gram", "digest").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("at", "first", "windows", "recurs")])
    # A run in which its gram recurs may repeat windows on its own.
    kinds = distinct.groupBy("gram").agg((F.count("*") + F.max(F.col("recurs").cast("int"))).alias("kinds")).where("kinds > 1")
    distinct = written(join_hot(distinct, kinds, ["gram"], "left").where("copies > 1 or kinds > 1"), "distinct")
    parts = F.ceil(F.col("kinds") / RUNS_A_GRAM)
    wanted = distinct.where("kinds > 1").groupBy("at").agg(F.collect_list(F.struct(
        "first", "windows", "gram", "digest", "copies", F.when(parts > 1, F.pmod(F.xxhash64("digest"), parts)).alias("part"))).alias("runs"))
    piece = lambda run: F.col("text").substr(run["first"] + 1, run["windows"] + length - 1)
    # Cut first, then explode, so that no row carries the whole text.
    cut = F.transform("runs", lambda run: F.struct(run["gram"], run["part"], run["digest"], run["copies"], piece(run).alias("text")))
    pieces = texts.join(wanted, "at").select(F.inline(cut).alias("gram", "part", "digest", "copies", "text"))
    compared = written(pieces.repartition("gram", "part").sortWithinPartitions("gram", "part").mapInArrow(
        lambda batches: _compare(batches, length), f"gram long, digest long, spans {SPANS}, part long, first long, settled boolean, core binary, windows array<binary>"), "compared")

    sorted_runs = compared.where("spans is not null").select("gram", "digest", "spans")
    cells = compared.where("core is not null").select("gram", "digest", "part", "first", "settled", "core", "windows")
    # A window holds its cell's core, so a core of one part alone rules out copies in others.
    met = cells.groupBy("core").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most").select("core")
    windows = written(join_hot(cells, met, ["core"]).select("gram", "digest", "first", "settled", F.posexplode("windows").alias("place", "window"))
                      .select("gram", "digest", (F.col("first") + F.col("place")).alias("first"), "settled", "window"), "windows")
    again = windows.groupBy("window").agg(F.count("*").alias("parts")).where("parts > 1")
    counted = (join_hot(windows.where("not settled"), again, ["window"]).groupBy("gram", "digest")
               .agg(F.collect_list(F.struct("first", F.lit(length).cast("long").alias("length"))).alias("spans")))
    whole = distinct.where("copies > 1").select("gram", "digest", F.array(F.struct(
        F.lit(0).cast("long").alias("first"), (F.col("windows") + length - 1).cast("long").alias("length"))).alias("spans"))
    found = whole.unionByName(sorted_runs).unionByName(counted)

    spans = (join_hot(runs.select("at", F.col("first").alias("run_first"), "gram", "digest"), found, ["gram", "digest"])
             .select("at", F.transform("spans", lambda s: F.struct((s["first"] + F.col("run_first")).alias("first"), s["length"].alias("length"))).alias("spans"))
             .groupBy("at").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    merged = spans.mapInArrow(_merge, f"at long, removed {SPANS}")
    joined = rows.join(merged, "at", "left").withColumn("removed", F.coalesce("removed", F.array().cast(SPANS)))
    raw = F.coalesce(F.col("row")[text_col], F.lit("")).cast("binary")
    return joined.select("row", F.when(F.size("removed") == 0, raw).otherwise(_without(raw, F.col("removed"))).alias("kept"), "removed")


def _tells_rows_apart(documents: DataFrame, id_col: str) -> bool:
    if documents.schema[id_col].dataType.simpleString() not in ("tinyint", "smallint", "int", "bigint"):
        return False
    repeated = documents.groupBy(id_col).agg(F.count("*").alias("n")).where(F.col(id_col).isNull() | (F.col("n") > 1))
    return repeated.isEmpty()


def _without(text, removed):
    """The bytes between the removed runs."""
    end = lambda span: span["first"] + span["length"]
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(removed, end))
    ends = F.concat(F.transform(removed, lambda s: s["first"]), F.array(F.length(text).cast("long")))
    gaps = F.zip_with(starts, ends, lambda a, b: F.hex(text.substr((a + 1).cast("int"), (b - a).cast("int"))))
    return F.unhex(F.array_join(gaps, ""))


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the gram at each place of ``data``."""
    grams, factor, size = BYTE_CODES[data], FACTOR, 1
    while size < GRAM:
        grams = grams[:-size] * np.uint64(factor) + grams[size:]
        factor, size = factor * factor % (1 << 64), size * 2
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    return grams


def _smallest_grams(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``data`` the smallest gram's hash, with the gram's place in the low bits."""
    grams = _grams(data)
    least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    size, count = 1, length - GRAM + 1
    while size * 2 <= count:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[:len(least) - (count - size)], least[count - size:])


def _cut(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that share their smallest gram, in blocks of bounded size."""
    for batch in bounded_slices(batches, "text"):
        texts, at = column_of(batch, "text"), column_of(batch, "at").to_numpy()
        joined = b"".join(texts.to_pylist())
        data, view = np.frombuffer(joined, np.uint8), memoryview(joined)
        ends = np.cumsum([len(text) for text in texts.to_pylist()])
        begins = np.concatenate(([0], ends[:-1]))
        for block in range(0, len(data) - length + 1, BLOCK):
            least = _smallest_grams(data[block:block + BLOCK + length - 1], length)
            last = block + len(least)
            inside = slice(*np.searchsorted(begins, [block, last]))
            closing = ends - length + 1
            past = slice(*np.searchsorted(closing, [block, last]))
            cuts = np.unique(np.concatenate(([block], np.flatnonzero(np.diff(least >> PLACE_BITS)) + block + 1, begins[inside], closing[past])))
            document = np.searchsorted(ends, cuts, side="right")
            windows = np.diff(np.append(cuts, last))
            whole = cuts + length <= ends[document]
            cuts, windows, document = cuts[whole], windows[whole], document[whole]
            digests = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(cuts.tolist(), (cuts + windows + length - 1).tolist())]
            recurs = least[cuts - block] != least[cuts - block + windows - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(at[document]), pa.array((cuts - begins[document]).astype(np.int32)), pa.array(windows.astype(np.int32)),
                 pa.array((least[cuts - block] >> PLACE_BITS).astype(np.int64)), pa.array(np.array(digests, np.uint64).view(np.int64)),
                 pa.array(recurs)],
                names=["at", "first", "windows", "gram", "digest", "recurs"])


def _compare(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows that different runs of a gram share; rows come sorted by gram and part."""
    waiting: list[tuple[tuple[int, int | None], int, int, bytes]] = []
    held = 0
    for batch in batches:
        columns = [column_of(batch, name).to_pylist() for name in ("gram", "part", "digest", "copies", "text")]
        for gram, part, *run in zip(*columns):
            if held >= SORTED_BYTES and (gram, part) != waiting[-1][0]:
                yield from _shared(waiting, length)
                waiting, held = [], 0
            waiting.append(((gram, part), *run))
            held += len(run[2])
    if waiting:
        yield from _shared(waiting, length)


def _shared(runs: list[tuple[tuple[int, int | None], int, int, bytes]], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of the runs' repeated windows; of grams in parts, also cells of windows to look for in other parts.

    A part names each different window once; it is settled if it repeats already.
    """
    names = pa.table({"gram": pa.array([run[0][0] for run in runs]), "digest": pa.array([run[1] for run in runs])})
    copies = np.array([run[2] for run in runs])
    text = b"".join(run[3] for run in runs)
    sizes = np.array([len(run[3]) for run in runs])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(runs)), counts)
    start = ranges(np.cumsum(sizes) - sizes, counts)
    offset = ranges(np.zeros(len(runs), np.int64), counts)

    alike = np.flatnonzero(_may_repeat(text, length)[start])
    classes = _classes(text, start[alike], length)
    _, leader, number, times = np.unique(classes, return_index=True, return_inverse=True, return_counts=True)
    again = np.zeros(len(start), bool)
    again[alike] = times[number] > 1
    settled = again & (copies[owner] == 1)  # runs with copies repeat as a whole
    if settled.any():
        yield _rows(*_spans(names, owner[settled], offset[settled], length))

    in_parts = np.array([run[0][1] is not None for run in runs])[owner]
    if in_parts.any():
        leads = np.zeros(len(start), bool)
        leads[alike[leader]] = True
        to_count = np.flatnonzero(in_parts & (~again | leads))
        repeats = again | (copies[owner] > 1)
        yield from _cells(runs, names, text, owner[to_count], start[to_count], offset[to_count], repeats[to_count], length)


def _cells(runs: list[tuple[tuple[int, int | None], int, int, bytes]], names: pa.Table, text: bytes, owner: np.ndarray, start: np.ndarray,
           offset: np.ndarray, settled: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring windows with the digest of the bytes that all windows of their cell hold.

    The cell follows from where a window has its smallest gram, so equal windows lie in cells with equal cores.
    """
    if not len(start):
        return
    grams = (_grams(np.frombuffer(text, np.uint8)) >> PLACE_BITS).astype(np.int64)
    wanted = np.repeat([run[0][0] for run in runs], [len(run[3]) for run in runs])[:len(grams)]
    places = np.flatnonzero(grams == wanted)
    place = places[np.searchsorted(places, start)]
    cell = (place - start) // CELL
    new = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(place, prepend=-1) != 0) | (np.diff(cell, prepend=-1) != 0)
                         | (np.diff(settled.astype(np.int8), prepend=-1) != 0))
    first = place[new] - cell[new] * CELL  # where the cell's last window begins
    cores = [xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(first.tolist(), (first - CELL + 1 + length).tolist())]
    windows = pa.array([xxhash.xxh3_128_digest(text[i:i + length]) for i in start.tolist()], pa.binary())
    parts = pa.array([run[0][1] for run in runs], pa.int64())
    yield _rows(names.take(pa.array(owner[new])), part=parts.take(pa.array(owner[new])), first=pa.array(offset[new]), settled=pa.array(settled[new]),
                core=pa.array(cores, pa.binary()), windows=pa.ListArray.from_arrays(pa.array(np.append(new, len(start)), pa.int32()), windows))


def _may_repeat(text: bytes, length: int) -> np.ndarray:
    """False for windows with a gram that no other place of ``text`` has."""
    slots = (_grams(np.frombuffer(text, np.uint8)) >> np.uint64(43)).astype(np.int64)
    lonely = np.concatenate(([0], np.cumsum(np.bincount(slots)[slots] == 1)))
    inside = length - GRAM + 1
    return lonely[inside:] == lonely[:-inside]


def _classes(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Numbers of equal windows; stretches of neighbouring windows that are equal as a whole are sorted once."""
    if not len(starts):
        return starts
    new = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    counts = np.diff(np.append(new, len(starts)))
    known: dict[bytes, int] = {}
    which = np.array([known.setdefault(text[a:a + n + length - 1], len(known)) for a, n in zip(starts[new].tolist(), counts.tolist())])
    sizes = np.array([len(stretch) for stretch in known])
    windows = sizes - length + 1
    classes = window_classes(b"".join(known), ranges(np.cumsum(sizes) - sizes, windows), length)
    return classes[ranges((np.cumsum(windows) - windows)[which], counts)]


def _spans(names: pa.Table, owner: np.ndarray, offset: np.ndarray, length: int) -> tuple[pa.Table, pa.Array]:
    """Runs with repeated windows and their spans; neighbouring windows make one span."""
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(offset, prepend=-2) != 1))
    counts = np.diff(np.append(new, len(owner)))
    owners, per_run = np.unique(owner[new], return_counts=True)
    spans = pa.StructArray.from_arrays([pa.array(offset[new]), pa.array(counts + length - 1)], names=["first", "length"])
    return names.take(pa.array(owners)), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_run)), pa.int32()), spans)


def _rows(names: pa.Table, spans: pa.Array | None = None, **cells: pa.Array) -> pa.RecordBatch:
    kinds = {"spans": pa.list_(pa.struct([("first", pa.int64()), ("length", pa.int64())])), "part": pa.int64(), "first": pa.int64(),
             "settled": pa.bool_(), "core": pa.binary(), "windows": pa.list_(pa.binary())}
    given = {"spans": spans} | cells
    return pa.RecordBatch.from_arrays([*(column.combine_chunks() for column in names.columns), *(pa.nulls(len(names), kind) if given.get(name) is None else given[name] for name, kind in kinds.items())],
                                      names=[*names.column_names, *kinds])


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite overlapping and touching spans of each row."""
    for batch in batches:
        lists = column_of(batch, "spans")
        flat = lists.flatten()
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        first, size = (flat.field(i).to_numpy() for i in (0, 1))
        order = np.lexsort((first, owner))
        owner, first, end = owner[order], first[order], (first + size)[order]
        shift = owner * (int(end.max(initial=0)) + 2)  # rows one after another, with a gap between
        reach = np.maximum.accumulate(end + shift) if len(end) else end
        new = np.flatnonzero(np.append(True, (first + shift)[1:] > reach[:-1])) if len(end) else np.zeros(0, np.int64)
        last = np.append(new[1:], len(end)) - 1
        spans = pa.StructArray.from_arrays([pa.array(first[new]), pa.array((reach - shift)[last] - first[new])], names=["first", "length"])
        starts = np.append(0, np.cumsum(np.bincount(owner[new], minlength=len(lists))))
        yield pa.RecordBatch.from_arrays([column_of(batch, "at"), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), spans)], names=["at", "removed"])
