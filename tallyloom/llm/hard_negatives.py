"""Hard negatives: vectors of another label that score almost as high as a true match.

Scores are exact inner products of integers, found by table lookups.  Of an anchor's
components, each group of eight has only 256 subset sums.  A candidate's components
are stored as bit planes, so eight of them give one byte a plane, which is the place of their
sum in the table.  Doubling the sum from plane to plane gives the full score.

Anchors lie in the shared folder.  Each task packs its candidates and reads the anchors
past them block by block, first for the best matches, then for the negatives below
each match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.files import locate
from tallyloom.llm.vectors import quantise
from tallyloom.session import run_folder

LOWEST = np.iinfo(np.int64).min


class Candidates:
    """Rows in id order, their components as packed bits: one byte for eight components and a plane."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, matrix = ids[order], labels[order], matrix[order]
        self.planes = 1 + max(int(matrix.max()).bit_length(), int(~matrix.min()).bit_length())
        bits = [np.packbits(matrix >> plane & 1, axis=1, bitorder="little") for plane in reversed(range(self.planes))]
        self.bytes = np.ascontiguousarray(np.stack(bits).transpose(0, 2, 1))  # plane, group, row

    def scores(self, anchors: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        """Inner products, anchors by rows."""
        groups = self.bytes.shape[1]
        parts = np.zeros((len(anchors), groups * 8), np.int64)
        parts[:, :anchors.shape[1]] = anchors
        largest = int(np.abs(parts).sum(axis=1).max()) << self.planes
        tables = np.zeros((groups, 256, len(anchors)), np.int32 if largest < 1 << 31 else np.int64)
        for bit in range(8):
            tables[:, 1 << bit:2 << bit] = tables[:, :1 << bit] + parts[:, bit::8].T[:, None, :]
        packed = self.bytes[:, :, rows]
        total = np.zeros((packed.shape[2], len(anchors)), tables.dtype)
        for plane in range(self.planes):
            total += total
            for group in range(groups):
                found = tables[group][packed[plane, group]]
                # The top plane is the sign and counts negative.
                np.subtract(total, found, out=total) if plane == 0 else np.add(total, found, out=total)
        return total.T.astype(np.int64)


def first_k(scores: np.ndarray, k: int) -> np.ndarray:
    """Mark the ``k`` highest of each row above ``LOWEST``, of equal ones the first."""
    if scores.shape[1] <= k:
        return scores > LOWEST
    kth = np.partition(scores, -k, axis=1)[:, -k:-k + 1 or None]
    above, level = scores > kth, (scores == kth) & (kth > LOWEST)
    tied = np.flatnonzero(level.sum(axis=1) + above.sum(axis=1) > k)
    level[tied] &= np.cumsum(level[tied], axis=1) <= k - above[tied].sum(axis=1, keepdims=True)
    return above | level


def lowest_allowed(positive: np.ndarray, percent: int) -> np.ndarray:
    """The smallest integer that is ``percent`` of ``positive`` or more."""
    whole, rest = np.divmod(positive, 100)
    return positive - ((100 - percent) * whole + (100 - percent) * rest // 100)


def _matches(candidates: Candidates, anchors: pa.Table, vectors: np.ndarray, k: int, percent: int, block: int) -> Iterator[tuple]:
    """Each anchor's best rows of its own label."""
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    by_label = np.argsort(candidates.labels, kind="stable")
    sorted_labels = candidates.labels[by_label]
    for label in np.unique(labels).tolist():
        mine = np.flatnonzero(labels == label)
        first, last = np.searchsorted(sorted_labels, label, "left"), np.searchsorted(sorted_labels, label, "right")
        for start in range(first, last, block):
            rows = by_label[start:min(start + block, last)]
            scores = candidates.scores(vectors[mine], rows)
            scores[ids[mine][:, None] == candidates.ids[rows]] = LOWEST
            anchor, row = np.nonzero(first_k(scores, k))
            yield ids[mine[anchor]], candidates.ids[rows[row]], scores[anchor, row]


def _negatives(candidates: Candidates, anchors: pa.Table, vectors: np.ndarray, k: int, percent: int, block: int) -> Iterator[tuple]:
    """For each anchor and match, the best rows of other labels that score no higher, and not far lower."""
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    matches = anchors["matches"].combine_chunks()
    count = np.diff(matches.offsets.to_numpy())
    place = matches.offsets.to_numpy()[:-1] - matches.offsets[0].as_py()
    match_id, match_score = (matches.flatten().field(i).to_numpy() for i in (0, 1))
    for start in range(0, len(candidates.ids), block):
        rows = slice(start, start + block)
        scores = candidates.scores(vectors, rows)
        scores[labels[:, None] == candidates.labels[rows]] = LOWEST
        for turn in range(int(count.max())):
            mine = np.flatnonzero(count > turn)
            match = place[mine] + turn
            high = match_score[match][:, None]
            inside = (scores[mine] <= high) & (scores[mine] >= np.maximum(lowest_allowed(high, percent), LOWEST + 1))
            some = inside.any(axis=1)
            mine, match = mine[some], match[some]
            chosen = np.where(inside[some], scores[mine], LOWEST)
            anchor, row = np.nonzero(first_k(chosen, k))
            yield ids[mine[anchor]], match_id[match[anchor]], match_score[match[anchor]], candidates.ids[rows][row], chosen[anchor, row]


def _past_anchors(search: Callable, folder: str, names: list[str], k: int, percent: int, scale: float, anchors_at_once: int = 256, block: int = 2048,
                  packed_rows: int = 1 << 17):
    """Run ``search`` for all candidates of a task and all anchors in ``folder``."""

    def blocks() -> Iterator[tuple[int, pa.Table, np.ndarray]]:
        store, path = locate(folder)
        for info in store.get_file_info(fs.FileSelector(path)):
            if info.path.endswith(".parquet"):
                with store.open_input_file(info.path) as file:
                    for batch in pq.ParquetFile(file).iter_batches(anchors_at_once):
                        for dim, (rows, vectors) in quantise(batch.column("vector"), scale).items():
                            yield dim, pa.Table.from_batches([batch]).take(pa.array(rows)), vectors

    def best(found: list[tuple]) -> pa.RecordBatch:
        """The ``k`` best rows of each search, from those of all blocks."""
        columns = [np.concatenate(parts) for parts in zip(*found)]
        *key, ids, scores = columns
        order = np.lexsort((ids, -scores, *key))
        columns = [c[order] for c in columns]
        new = np.append(True, np.any([c[1:] != c[:-1] for c in columns[:len(key)]], axis=0))[:len(order)]
        start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        kept = np.arange(len(order)) - start < k
        return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns], names=names)

    def flush(waiting: dict[int, list]) -> Iterator[pa.RecordBatch]:
        packed = {dim: Candidates(*map(np.concatenate, zip(*parts))) for dim, parts in waiting.items()}
        waiting.clear()
        for dim, anchors, vectors in blocks() if packed else ():
            found = list(search(packed[dim], anchors, vectors, k, percent, block)) if dim in packed and len(vectors) else []
            if found:
                yield best(found)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for dim, (rows, matrix) in quantise(batch.column(2), scale).items():
                if len(rows):
                    waiting.setdefault(dim, []).append((ids[rows], labels[rows], matrix))
            if sum(len(part[0]) for parts in waiting.values() for part in parts) >= packed_rows:
                yield from flush(waiting)
        yield from flush(waiting)

    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   k: int = 5, percent: int = 80, scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its ``k`` best matches, the ``k`` best negatives.

    A match is another row of the anchor's label, a negative a row of another label that scores
    no higher than the match and at least ``percent`` of it.  Scores are inner products of
    ``floor(scale * x)``.  Higher scores come first, ties by smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Fewer rows come back where fewer exist.  Ids are integers; labels may have any type.
    Rows with a null id, label or vector, an empty vector, or null or non-finite components take no
    part.  Vectors of different lengths are not compared.  Rows with an anchor's id are
    no match of it; of several, the smallest is the anchor.  Other repeated rows count each
    time.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard-negatives")
    whole = vectors.schema[label_col].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    label = F.col(label_col).cast("long") if whole else F.xxhash64(label_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(F.col(label_col).isNotNull(), label).alias("label"),
                          F.col(vector_col).alias("vector"), is_anchor.alias("anchor")).where("id is not null and label is not null and size(vector) > 0")
    anchors = (rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    anchors.write.parquet(f"{folder}/anchors")
    rows = rows.drop("anchor")
    best = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "id")
    names = ["anchor_id", "id", "score"]
    matches = (rows.mapInArrow(_past_anchors(_matches, f"{folder}/anchors", names, k, percent, scale), "anchor_id long, id long, score long")
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
               .groupBy(F.col("anchor_id").alias("id")).agg(F.array_distinct(F.collect_list(F.struct("id", "score"))).alias("matches")))
    spark.read.parquet(f"{folder}/anchors").join(matches, "id").write.parquet(f"{folder}/matched")
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    best = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.col("negative_score").desc(), "negative_id")
    found = rows.mapInArrow(_past_anchors(_negatives, f"{folder}/matched", names, k, percent, scale), ", ".join(f"{name} long" for name in names))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
