"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are quantised to integers and treated as documents whose terms are
the dimensions.  Every task cuts its rows into document-range blocks and keeps
the largest and smallest value of each term in a block.  For a query, the sum
of the term extremes times the query's weights bounds every score in a block.
Queries visit their blocks from the highest bound down, score them through the
block's forward index (its integer rows) and stop once the next bound is below
the k-th best score.  A last step merges the tasks' best rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.vectors import product, quantise

LOWEST = np.iinfo(np.int64).min


class BestRows:
    """The ``k`` best (score, id) pairs of each query so far; ties go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.rows = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0, np.int64)
        self.kth = np.full(len(queries), LOWEST)

    def offer(self, which: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take scores (queries in ``which`` by ``ids``) into account."""
        scores[self.query_ids[which][:, None] == ids[None, :]] = LOWEST
        floor = self.kth[which]
        if scores.shape[1] > self.k:
            floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, col = np.nonzero((scores >= floor[:, None]) & (scores > LOWEST))
        rows = np.concatenate((self.rows, which[row]))
        found = np.concatenate((self.ids, ids[col]))
        values = np.concatenate((self.scores, scores[row, col]))
        order = np.lexsort((found, -values, rows))
        rows, found, values = rows[order], found[order], values[order]
        first = np.searchsorted(rows, np.arange(len(self.queries)))
        rank = np.arange(len(rows)) - first[rows]
        best = rank < self.k
        self.rows, self.ids, self.scores = rows[best], found[best], values[best]
        full = rank == self.k - 1
        self.kth[rows[full]] = values[full]

    def search(self, ids: np.ndarray, matrix: np.ndarray, block_rows: int) -> None:
        """Score the rows of ``matrix`` block by block, the most promising block of each query first."""
        edges = range(0, len(ids), block_rows)
        highest = np.array([matrix[e:e + block_rows].max(axis=0) for e in edges])
        lowest = np.array([matrix[e:e + block_rows].min(axis=0) for e in edges])
        bounds = product(np.maximum(self.queries, 0), highest) + product(np.minimum(self.queries, 0), lowest)
        order = np.argsort(-bounds, axis=1, kind="stable")
        going = np.arange(len(self.queries))
        for turn in range(order.shape[1]):
            block = order[going, turn]
            going = going[bounds[going, block] >= self.kth[going]]
            if not len(going):
                return
            block = order[going, turn]
            for b in np.unique(block).tolist():
                which = going[block == b]
                part = slice(b * block_rows, (b + 1) * block_rows)
                self.offer(which, ids[part], product(self.queries[which], matrix[part]))


def top_inner_products(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 5, scale: float = 256.0, block_rows: int = 1024,
                       queries_at_once: int = 4096) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query.

    ``is_query`` marks the rows that are queries; all rows are candidates, but
    for those with the query's own id.  Returns query_id, rank (from 1),
    vec_id and score; a query with fewer candidates than ``k`` gets them all.

    Rows without an id and vectors that are null, empty or hold null or
    non-finite components take no part; components beyond about a million are an error.  Vectors of different lengths are not
    compared.  A repeated candidate row counts each time; of several vectors
    under one query id the smallest is the query.  An empty table gives no rows.

    Queries are searched in sets of about ``queries_at_once``, so what is sent
    to the tasks has a fixed size however many queries there are.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    queries = (vectors.where(is_query).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
               .where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector")))
    sets = max(1, -(-queries.count() // queries_at_once))
    found = None
    for number in range(sets):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(sets)) == number).toArrow().combine_chunks()
        by_dim = {}
        if part.num_rows:
            ids = part.column("id").combine_chunks().to_numpy()
            for dim, (kept, matrix) in quantise(part.column("vector").combine_chunks(), scale).items():
                by_dim[dim] = (ids[kept], matrix)
        shared = spark.sparkContext.broadcast(by_dim)
        best = rows.mapInArrow(_searcher(shared, k, scale, block_rows), "query_id long, vec_id long, score long")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(shared, k: int, scale: float, block_rows: int, blocks_at_once: int = 16):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {dim: BestRows(ids, matrix, k) for dim, (ids, matrix) in shared.value.items() if len(ids)}
        waiting: dict[int, list] = {dim: [] for dim in best}

        def flush(dim: int) -> None:
            if waiting[dim]:
                ids, parts = zip(*waiting[dim])
                best[dim].search(np.concatenate(ids), np.concatenate(parts), block_rows)
                waiting[dim].clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for dim, (kept, matrix) in quantise(batch.column(1), scale).items():
                if dim in best and len(kept):
                    waiting[dim].append((ids[kept], matrix))
                    if sum(len(x) for x, _ in waiting[dim]) >= block_rows * blocks_at_once:
                        flush(dim)
        for dim, rows in best.items():
            flush(dim)
            yield pa.RecordBatch.from_arrays([pa.array(rows.query_ids[rows.rows]), pa.array(rows.ids), pa.array(rows.scores)],
                                             names=["query_id", "vec_id", "score"])

    return search
