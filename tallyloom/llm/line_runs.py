"""Repeated line runs across documents, found with a distributed suffix array.

Documents are sequences of line ids.  Prefix doubling sorts their suffixes: a
suffix's rank by its first ``2k`` lines follows from its rank by ``k`` lines and
that of the suffix ``k`` lines on.  Each turn sorts the distinct pairs of ranks,
so a pair that millions of suffixes share is one row.  Suffixes whose lines
occur nowhere else leave at the start.

Suffixes that share their first lines form an interval of the suffix array,
here called by the ranks of the first and the last ``2^k`` lines of the run.  The
first member of an interval in document order keeps the run, and the later
ones lose it.  Runs are tested at the shortest length that has enough words, both
from each line on and up to each line; together these cover the longest runs.

Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.joins import join_hot
from tallyloom.session import run_folder

DOC = ["id", "version"]


def remove_repeated_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 25,
                         report: bool = True) -> DataFrame:
    """Delete later copies of runs of whole lines that hold at least ``min_words`` words.

    Returns every row of ``documents`` with the lines that stay in ``text_col``
    and, with ``report``, n_lines and n_removed.  All other columns stay.

    The copy that stays is the first by id, then by a hash of the text, then by
    place; it may stand in the same document.  Lines are compared without white
    space at their ends, with tabs as spaces; words are what spaces part.  Blank lines go where the lines on both sides go.  Null texts
    stay null.  Rows that repeat an id and a text are treated alike, as one
    document.  Null ids come first.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "line-runs")
    keyed = documents.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text_col).alias("version"),
                             F.split(text_col, "\n").alias("lines"))
    ranges = _later_copies(keyed.select(*DOC, F.posexplode("lines").alias("pos", "line")), folder, min_words)
    removed = (ranges.select(*DOC, F.explode(F.sequence("first", "last")).alias("pos")).groupBy(*DOC)
               .agg(F.sort_array(F.collect_set("pos")).alias("removed")))
    joined = keyed.join(removed, DOC, "left")
    # What stays lies between neighbouring removed lines.
    edges = F.concat(F.array(F.lit(-1)), F.col("removed"), F.array(F.size("lines")))
    gap = lambda p, i: F.slice("lines", F.element_at("edges", i + 1) + 2, p - F.element_at("edges", i + 1) - 1)
    blank = lambda part: F.forall(part, lambda line: F.trim(line) == "")
    between = F.transform(F.col("removed"), lambda p, i: F.when((i == 0) | ~blank(gap(p, i)), gap(p, i)).otherwise(F.array().cast("array<string>")))
    rest = F.slice("lines", F.element_at("edges", -2) + 2, F.size("lines") - F.element_at("edges", -2) - 1)
    kept = F.array_join(F.concat(F.flatten(between), rest), "\n")
    text = F.when(F.col("removed").isNull(), F.col("row")[text_col]).otherwise(kept)
    extra = [F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed")] if report else []
    return joined.withColumn("edges", F.when(F.col("removed").isNotNull(), edges)).select(
        *[text.alias(c) if c.lower() == text_col.lower() else F.col("row")[c].alias(c) for c in documents.columns], *extra)


def _later_copies(lines: DataFrame, folder: str, min_words: int) -> DataFrame:
    """First and last place of runs that hold ``min_words`` words and occur earlier too."""
    spark = lines.sparkSession
    line = F.trim(F.regexp_replace("line", "[\\t\\r]", " "))
    words = F.regexp_count("line", F.lit("[^ ]+"))
    full = lines.select(*DOC, "pos", line.alias("line")).where("line <> ''").select(*DOC, "pos", F.xxhash64("line").alias("rank"), words.alias("words"))
    repeated = full.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    join_hot(full, repeated.withColumn("again", F.lit(True)), ["rank"], "left").write.parquet(f"{folder}/lines")
    full = spark.read.parquet(f"{folder}/lines")

    in_doc = Window.partitionBy(*DOC)
    ordered = in_doc.orderBy("pos")
    placed = (full.distinct().withColumn("seq", F.row_number().over(ordered))
              .withColumn("after", F.sum("words").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).withColumn("before", F.col("after") - F.col("words"))
              .withColumn("total", F.max("after").over(in_doc)))
    # The shortest runs with enough words, from each line on and up to each line.
    ahead = in_doc.orderBy("before").rangeBetween(Window.currentRow, min_words - 1)
    behind = in_doc.orderBy("after").rangeBetween(-(min_words - 1), Window.currentRow)
    whole = lambda w: F.count("*").over(w) == F.count("again").over(w)
    runs = placed.select(
        *DOC, "seq", "pos", "rank", "again",
        F.when((F.col("total") - F.col("before") >= min_words) & whole(ahead), F.struct(
            F.col("seq").alias("seq"), F.count("*").over(ahead).cast("int").alias("length"), F.col("pos").alias("first"), F.max("pos").over(ahead).alias("last"))).alias("on"),
        F.when((F.col("after") >= min_words) & whole(behind), F.struct(
            F.min("seq").over(behind).alias("seq"), F.count("*").over(behind).cast("int").alias("length"), F.min("pos").over(behind).alias("first"), F.col("pos").alias("last"))).alias("up"))
    runs.where("again").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    wanted = runs.select(*DOC, F.explode(F.array_compact(F.array("on", "up"))).alias("run")).select(*DOC, "run.*").distinct()

    longest = wanted.agg(F.max("length")).first()[0] or 1
    ranks = runs.select(*DOC, "seq", "rank").withColumn("step", F.lit(0))
    levels = ranks
    for step in range(1, int(longest).bit_length()):
        ranks = _double(ranks, 1 << (step - 1), f"{folder}/step={step}").withColumn("step", F.lit(step))
        levels = levels.unionByName(ranks)
    # A run's interval in the suffix array: the ranks of its first and last 2^k lines, with 2^k the most that fit.
    named = wanted.withColumn("step", F.floor(F.log2("length")).cast("int")).withColumn("tail", F.col("seq") + F.col("length") - F.expr("shiftleft(1, step)"))
    heads = levels.withColumnRenamed("rank", "head")
    tails = levels.select(*DOC, F.col("seq").alias("tail"), F.col("rank").alias("end"), "step")
    named = named.join(heads, [*DOC, "seq", "step"]).join(tails, [*DOC, "tail", "step"])
    interval = ["length", "head", "end"]
    place = F.struct("id", "version", "first")
    kept = named.groupBy(*interval).agg(F.min(place).alias("kept"), F.max(place).alias("latest")).where("kept < latest").drop("latest")
    return join_hot(named, kept, interval).where(place > F.col("kept")).select(*DOC, "first", "last")


def _double(ranks: DataFrame, length: int, path: str) -> DataFrame:
    """Ranks by the first ``2 * length`` lines, for the suffixes that share these with others."""
    spark = ranks.sparkSession
    apart = Window.partitionBy(*DOC).orderBy("seq").rangeBetween(length, length)
    pairs = ranks.select(*DOC, "seq", F.col("rank").alias("head"), F.max("rank").over(apart).alias("end")).where("end is not null")
    # Numbers given in sorted order grow with the pair, whichever task gives them.
    order = pairs.groupBy("head", "end").agg(F.count("*").alias("n")).where("n > 1").select("head", "end").orderBy("head", "end")
    order.withColumn("rank", F.monotonically_increasing_id()).write.parquet(f"{path}/order")
    pairs.join(spark.read.parquet(f"{path}/order"), ["head", "end"]).select(*DOC, "seq", "rank").write.parquet(f"{path}/ranks")
    return spark.read.parquet(f"{path}/ranks")
