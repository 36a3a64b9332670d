"""From raw documents to packed training windows.

``run`` writes each stage to the shared folder and reads it back as the next
one's input, so a lost executor costs at most the stage that runs.

    from corpus_pipeline import run
    windows = run(spark, "/data/corpus")   # a folder with documents, labels and benchmark
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.decontamination import drop_contaminated
from tallyloom.llm.line_runs import remove_repeated_runs
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.quality import learn_quality, score_quality
from tallyloom.llm.queries import GOOD_FROM, held_out, table, tokenizer_file
from tallyloom.llm.simhash import keep_one_per_group
from tallyloom.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = learn_quality(docs, table(spark, sf_dir, "labels"), ~held_out())
    return score_quality(docs, model, score_col="quality_score").where(F.col("quality_score") >= GOOD_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs, and documents that consist of nothing else."""
    left = remove_repeated_runs(docs).where("n_removed = 0 or length(trim(text)) > 0")
    return left.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every SimHash group."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left, packed into training windows."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed windows."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
