"""The corpus operators applied to the tables of a dataset folder.

Each function takes the session and the folder, runs one operator over a whole
table with production settings, and returns what it found per row.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.collocations import collocations
from tallyloom.llm.decontamination import find_benchmark_passages
from tallyloom.llm.line_runs import remove_repeated_runs
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.quality import learn_quality, score_quality
from tallyloom.llm.repeated_bytes import remove_repeated_bytes
from tallyloom.llm.sharding import interleave_sources
from tallyloom.llm.simhash import simhash_groups
from tallyloom.llm.token_files import read_token_files, write_token_files
from tallyloom.llm.topk_search import top_inner_products
from tallyloom.llm.warc import archive_pages, archived_pages
from tallyloom.session import run_folder

GOOD_FROM = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id"):
    """A fifth of the documents, by a checksum of the id, which no model learns from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) == 0


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages of benchmark items."""
    return find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once all strings of 200 bytes that occur twice are gone."""
    return remove_repeated_bytes(table(spark, data_dir, "documents"), id_col="doc_id").select(
        "row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of all documents."""
    return simhash_groups(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all."""
    return top_inner_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read back what the archive says of each."""
    folder = run_folder(spark, "web-archive")
    archive_pages(table(spark, data_dir, "pages"), folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return archived_pages(spark, folder)


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read back a digest of each."""
    files = write_token_files(table(spark, data_dir, "documents"), run_folder(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(files)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from labels outside the held-out fifth."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_quality(documents, table(spark, data_dir, "labels"), ~held_out())
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def documents_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    return remove_repeated_runs(table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations(table(spark, data_dir, "documents"))


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal length with the same mixture of sources.

    Only the size and checksum of a text move with its row.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                      F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave_sources(rows, shards=8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                                     F.lit(None).cast("int").alias("grown_shard"), "source")
