"""Phrases whose words occur together far more often than their parts would suggest.

Each task cuts its texts into shards of bounded size and builds a word index
(``phrase_index``) of each.  The index lists the shard's phrases with their counts, and
Spark sums these over all shards.  Lengths are counted one after the other: a
phrase can only be frequent if both phrases that lack its first or last word are.
Frequent phrases are marked in a bitmap of fixed size that all tasks get.  It may
let rare phrases pass, never the reverse, and their counts decide in the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.batches import bounded_slices, column_of
from tallyloom.llm.phrase_index import PhraseIndex, Phrases
from tallyloom.session import run_folder

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACES = np.zeros(256, bool)
SPACES[[9, 32]] = True
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?\n\v\f\r"]] = True

FILTER_BITS = 27  # 16 MB


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Lower-case words of all texts: word number, piece number and text number of each, and the distinct words.

    Sentence marks and line breaks end a piece, and so does the end of a text.  A null has no words.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = LOWER[np.frombuffer(data or b"", np.uint8)[edges[0]:edges[-1]]]
    edges = edges - edges[0]
    ends = ENDS[raw]
    inside = ~(ends | SPACES[raw])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = edges[:-1][np.diff(edges) > 0]
    starts[cuts] = inside[cuts]
    starts = np.flatnonzero(starts)
    owner = np.searchsorted(edges, starts, side="right") - 1
    piece = np.cumsum(ends, dtype=np.int32)[starts] + owner
    letters = raw[inside]
    begins = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, len(letters))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(begins), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), piece, owner, coded.dictionary


def may_be_frequent(hashes: np.ndarray, phrases: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Look rows of word numbers up in the bitmap; the same formula as in ``_bitmap``."""
    slot = np.zeros(len(phrases), np.uint64)
    for place in range(phrases.shape[1]):
        slot ^= hashes[phrases[:, place]] >> np.uint64(7 * place)
    slot &= np.uint64((1 << FILTER_BITS) - 1)
    return bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) > 0


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Bits of the given phrases; at most ``2^FILTER_BITS`` of them, whatever the table's size."""
    mixed = F.aggregate(F.transform(F.split("phrase", " "), lambda word, i: F.call_function("shiftrightunsigned", F.xxhash64(word), i * 7)),
                        F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
    slots = phrases.select(mixed.bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("slot"))
    rows = slots.groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _counter(length: int, shared, shard_bytes: int):
    """Counts of the phrases of ``length`` words in each shard; for length 2 also of words, and of all words together."""

    def table(langs: pa.Array, dictionary: pa.Array, found: Phrases, size: int) -> Iterator[pa.RecordBatch]:
        for first in range(0, len(found.count), 1 << 16):
            part = found.where(slice(first, first + (1 << 16)))
            word, lang = np.divmod(part.words - 1, len(langs))
            texts = [dictionary.take(pa.array(column)) for column in word.T]
            phrase = pc.binary_join_element_wise(*texts, pa.scalar(b" ", pa.large_binary())) if size > 1 else texts[0]
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(lang[:, 0])), phrase.cast(pa.string()),
                                              pa.array(np.full(len(word), size, np.int32)), pa.array(part.count)], names=["lang", "phrase", "words", "n"])

    def count(shard: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(shard).combine_chunks()
        langs = rows["lang"].combine_chunks().dictionary_encode()
        number, piece, owner, dictionary = word_ids(rows["text"].combine_chunks())
        if not len(number):
            return
        of_lang, langs = langs.indices.to_numpy(zero_copy_only=False)[owner], langs.dictionary
        # Words of different languages are different words; a 0 follows each piece.
        last = np.append(piece[1:] != piece[:-1], True)
        symbols = np.zeros(len(number) + int(last.sum()), np.int32)
        symbols[np.arange(len(number)) + np.cumsum(last) - last] = 1 + number * len(langs) + of_lang
        index = PhraseIndex(symbols, length)
        found = index.words()
        if length == 2:
            yield from table(langs, dictionary, found, 1)
            totals = np.bincount(of_lang, minlength=len(langs))
            yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(langs), pa.string()), pa.array(np.zeros(len(langs), np.int32)), pa.array(totals)],
                                             names=["lang", "phrase", "words", "n"])
            yield from table(langs, dictionary, index.longer_left(found), 2)
            return
        hashes = np.array([xxhash.xxh64_intdigest(word, 42) for word in dictionary.to_pylist()], np.uint64)
        passes = lambda phrases: may_be_frequent(hashes, (phrases - 1) // len(langs), shared.value)
        found = index.longer_left(found.where(passes(found.words)))
        for _ in range(length - 2):
            found = index.longer_right(found.where(passes(found.words)))
            found = found.where(passes(found.words[:, 1:]))
        yield from table(langs, dictionary, found, length)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for part in bounded_slices(batches, "text", shard_bytes):
            shard.append(part)
            size += column_of(part, "text").nbytes
            if size >= shard_bytes:
                yield from count(shard)
                shard, size = [], 0
        if shard:
            yield from count(shard)

    return run


def phrase_counts(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10,
                  shard_bytes: int = 2 << 20) -> DataFrame:
    """All phrases of 1 to ``max_words`` (at least 2) words that occur ``min_count`` times in their language.

    Returns lang, phrase, words and n.  One more row a language, with a null phrase
    and 0 words, counts all its words.  The table lies in the shared folder.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "phrase-counts")
    texts = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    schema = "lang string, phrase string, words int, n long"
    shared = None
    for length in range(2, max_words + 1):
        if length > 2:
            known = spark.read.schema(schema).parquet(f"{folder}/*")
            shared = spark.sparkContext.broadcast(_bitmap(known.where("words > 0")))
        counts = texts.mapInArrow(_counter(length, shared, shard_bytes), schema).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
        counts.where((F.col("n") >= min_count) | (F.col("words") == 0)).write.parquet(f"{folder}/length={length}")
        if shared:
            shared.destroy()
    return spark.read.schema(schema).parquet(f"{folder}/*")


def collocations(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10,
                 covered_percent: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language.

    Texts are lower-cased (A-Z); spaces and tabs part words, and phrases never go over
    ``. , ; : ! ?`` or a line break.  A phrase that occurs a times is cut in two parts, which
    occur l and r times; its score is a million times a * a / (l * r), rounded down, at the
    weakest cut (the first of several).  A phrase is left out if a longer frequent one around
    it has ``covered_percent`` of its occurrences or more.

    Returns lang, rank (from 1, by score, then a, then the phrase), phrase, a, l, r, n (all
    words of the language) and score.  Null texts count as empty, null languages as ``und``.
    Repeated rows count each time.  An empty table gives no rows.
    """
    counts = phrase_counts(documents, text_col, lang_col, max_words, min_count)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("list"))
    part = lambda first, length: F.array_join(F.slice("list", first, length), " ")
    known = counts.where("words > 0").select("lang", "phrase", "n")
    cuts = (phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
            .select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
            .join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    # Decimals of 38 digits hold the products, and div drops the fraction.
    score = F.expr("(cast(1000000 as decimal(38,0)) * cast(a as decimal(38,0)) * a) div (cast(l as decimal(38,0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    inner = (phrases.where("words > 2").withColumn("length", F.explode(F.expr("sequence(2, words - 1)")))
             .withColumn("first", F.explode(F.expr("sequence(1, words - length + 1)")))
             .groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around")))
    strongest = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (scored.join(inner, ["lang", "phrase"], "left").where(F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * covered_percent))
            .select("lang", "phrase", "a", "weakest.*").withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= most)
            .join(counts.where("words = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
