"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

A fingerprint takes the majority of each bit over the hashes of a document's
word shingles.  Equal fingerprints are one node from the start, so exact
copies never meet again.  To find fingerprints within the radius, the 64 bits
are cut into blocks: with at most ``radius`` differing bits, at least
``blocks - radius`` blocks agree.  Each choice of that many blocks deals the
fingerprints to shards by the bits of these blocks, and every shard with more
than one fingerprint grows a BK-tree: children hang under the integer Hamming
distance to their parent, and a search follows only edges whose distance lies
within the radius of its own.  A shard reports links that connect what it
found, not all pairs.  Connected components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.batches import bounded_slices, column_of, texts_of
from tallyloom.llm.components import connected_components
from tallyloom.session import run_folder

SEED = 42


def shingle_hashes(text: str, size: int, words_at_once: int = 200_000) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``size`` words, in pieces; fewer words count as one run.

    Words are what lies between ASCII white space, with A-Z in lower case.
    """
    words = text.encode("utf-8", "replace").lower().split()
    digest = xxhash.xxh64_intdigest
    if 0 < len(words) < size:
        yield np.array([digest(b" ".join(words), SEED)], np.uint64)
    for first in range(0, len(words) - size + 1, words_at_once):
        part = words[first:first + words_at_once + size - 1]
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
        starts = np.concatenate(([0], ends[:-1]))
        line = b" ".join(part)
        yield np.fromiter((digest(line[s:e], SEED) for s, e in zip(starts[:len(part) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())),
                          np.uint64, len(part) - size + 1)


def fingerprints(texts: list[str], size: int) -> np.ndarray:
    """The fingerprint of each text: a bit is 1 if set in over half of the hashes."""
    ones = np.zeros((len(texts), 64), np.int64)
    total = np.zeros(len(texts), np.int64)
    waiting: list[tuple[int, np.ndarray]] = []

    def count() -> None:
        if waiting:
            owners = np.array([owner for owner, _ in waiting])
            lengths = np.array([len(h) for _, h in waiting])
            hashes = np.concatenate([h for _, h in waiting])
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            np.add.at(ones, owners, np.add.reduceat(bits, np.cumsum(lengths) - lengths, axis=0, dtype=np.int64))
            np.add.at(total, owners, lengths)
            waiting.clear()

    held = 0
    for owner, text in enumerate(texts):
        for hashes in shingle_hashes(text, size):
            waiting.append((owner, hashes))
            held += len(hashes)
            if held > 200_000:
                count()
                held = 0
    count()
    return np.packbits(2 * ones > total[:, None], axis=1, bitorder="little").view("<u8").reshape(-1)


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> list[int]:
        """Numbers of the stored values at most ``radius`` bits away."""
        found, todo = [], [0] if self.values else []
        while todo:
            node = todo.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    todo.append(child)
        return found

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        node, new = 0, len(self.values) - 1
        while node != new:
            node = self.children[node].setdefault((self.values[node] ^ value).bit_count(), new)


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all values of a shard which the radius connects; no link is needed twice."""
    tree, links, parent = BKTree(), [], []

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for new, value in enumerate(values):
        parent.append(new)
        for near in tree.within(value, radius):
            top = root(near)
            if top != parent[new]:
                links.append((value, values[near]))
                parent[top] = root(new)
        tree.add(value)
    return links


def simhash_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   radius: int = 3, blocks: int = 5) -> DataFrame:
    """Group documents whose SimHash fingerprints link at ``radius`` or fewer differing bits.

    Returns id_col, fingerprint (16 hexadecimal digits), component_id (the
    smallest id that links reach), text_hash, and is_first, which marks the first
    document of each group by id and text_hash; a row for every row of ``documents``.

    Whole texts count, at any length.  Null, empty and blank texts have the
    fingerprint zero and link like any other; so do repeated rows.  A null id
    names a component only if no document in it has another.  An empty
    table gives no rows.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "simhash")

    def print_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            prints = fingerprints(texts_of(batch, "text"), shingle_words)
            yield pa.RecordBatch.from_arrays([column_of(batch, "id"), column_of(batch, "hash"), pa.array(prints.view(np.int64))], names=["id", "hash", "print"])

    schema = "id long, hash long, print long"
    (documents.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
     .mapInArrow(print_rows, schema).write.parquet(f"{folder}/prints"))
    prints = spark.read.schema(schema).parquet(f"{folder}/prints")
    # Null ids come last: a group is named after one only if it has no other.
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "hash")
    nodes = prints.groupBy("print").agg(F.min(place).alias("first"))

    edges_of_block = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << edges_of_block[b + 1]) - (1 << edges_of_block[b])) for b in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = nodes.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m).cast("long")) for m in signed]))
                          .alias("choice", "bits")).select("print", F.xxhash64("choice", "bits").alias("shard"))

    def link_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def linked(values: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
            first = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1])))
            last = np.concatenate((first[1:], [len(shard)]))
            links = [link for s, e in zip(first[last - first > 1].tolist(), last[last - first > 1].tolist())
                     for link in shard_links(values[s:e].tolist(), radius)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            if batch.num_rows:
                values = np.concatenate((rest[0], batch.column(0).to_numpy().view(np.uint64)))
                shard = np.concatenate((rest[1], batch.column(1).to_numpy()))
                whole = int(np.searchsorted(shard, shard[-1]))
                if whole:
                    yield linked(values[:whole], shard[:whole])
                rest = values[whole:], shard[whole:]
        if len(rest[0]):
            yield linked(*rest)

    links = shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(link_rows, "a long, b long")
    groups = connected_components(links)
    known = nodes.join(groups, nodes["print"] == groups["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    firsts = known.groupBy("component").agg(F.min("first").alias("first"))
    members = known.drop("first").join(firsts, "component").select(F.col("print").alias("of"), "first")
    return prints.join(members, prints["print"] == members["of"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"),
        F.col("hash").alias("text_hash"), place.eqNullSafe(F.col("first")).alias("is_first"))


def keep_one_per_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The first document of every group that ``simhash_groups`` finds, with all its columns.

    Rows that repeat an id and a text are one document and leave one row.
    """
    firsts = (simhash_groups(documents.select(id_col, text_col), id_col, text_col, **settings).where("is_first")
              .select(_key(F.col(id_col)).alias("key"), F.col("text_hash").alias("hash")).distinct())
    rows = documents.select(F.struct("*").alias("row"), _key(F.col(id_col)).alias("key"), F.xxhash64(text_col).alias("hash"))
    number = F.row_number().over(Window.partitionBy("key", "hash").orderBy("key"))
    return rows.join(firsts, ["key", "hash"], "left_semi").withColumn("number", number).where("number = 1").select("row.*")


def _key(id_column: Column) -> Column:
    return F.coalesce(id_column.cast("long"), F.lit(-(1 << 63)))
