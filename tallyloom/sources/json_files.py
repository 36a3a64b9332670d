"""JSON exports in either usual layout: one object per line, or one array of objects per file.

The layout is told file by file, so a folder may hold both.  Files with an object
per line split across tasks as they are.  An array is cut at every ``}``, also
in the middle of an object, so that it splits too, and the cuts between its objects
are found from the brackets and quotes before them.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"mode": "FAILFAST"}


def read_json_rows(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """All objects in the JSON files at ``path``; files in neither layout are an error.

    The first sign of each file is brought to the driver, which lists the files anyway.
    """
    pieces = _pieces(spark, path)
    sign = F.min_by(F.substring(F.regexp_replace("value", r"^\s+", ""), 1, 1), F.struct("start", "pos"))
    layouts: dict[str, list[str]] = {"{": [], "[": []}
    for file, first in pieces.where(F.col("value").rlike(r"\S")).groupBy("file").agg(sign).collect():
        if first not in layouts:
            raise ValueError(f"{file} holds neither a JSON array nor JSON objects by line")
        layouts[first].append(unquote(urlparse(file).path) if file.startswith("file:") else unquote(file))
    rows = spark.createDataFrame([], schema)
    if layouts["{"]:
        rows = spark.read.schema(schema).options(**STRICT).json(layouts["{"])
    if layouts["["]:
        objects = _array_objects(_pieces(spark, layouts["["])).select(F.from_json("text", schema, STRICT).alias("row")).select("row.*")
        rows = rows.unionByName(objects) if layouts["{"] else objects
    return rows


def _pieces(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Files cut after every ``}``, which is left out; ``pos`` grows within a split."""
    return spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("pos"), "value")


def _count(text: Column, sign: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))


def _array_objects(pieces: DataFrame) -> DataFrame:
    """The text of each object in files that hold one array.

    A ``}`` ends an object if it is in no string and closes the outermost bracket.  Both
    depend on all text before.  Each split works them out for a start outside and inside a
    string; a table with one row per split then tells which holds, and how deep it starts.
    """
    split = Window.partitionBy("file", "start")
    so_far = split.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    earlier = split.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    bare = F.regexp_replace("value", r"(?s)\\.", "")
    outside = lambda text: F.regexp_replace(text, r'"[^"]*+(?:"|$)', "")
    counted = pieces.select("*", _count(bare, '"').alias("quotes"), _count(outside(bare), "{").alias("opens"),
                            _count(outside(F.concat(F.lit('"'), bare)), "{").alias("opens_quoted"))
    counted = counted.withColumn("quoted", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    for start in (0, 1):
        quoted = (F.col("quoted") + start) % 2
        change = F.when(quoted == 1, F.col("opens_quoted")).otherwise(F.col("opens")) - F.when((quoted + F.col("quotes")) % 2 == 1, 0).otherwise(1)
        counted = counted.withColumn(f"change{start}", change).withColumn(f"depth{start}", F.sum(f"change{start}").over(so_far))
    by_start = Window.partitionBy("file").orderBy("start")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    splits = (counted.groupBy("file", "start").agg(F.sum("quotes").alias("quotes"), *[f(c + s).alias(n + s) for s in "01" for f, c, n in (
        (F.sum, "change", "total"), (F.min, "depth", "least"))])
        .withColumn("from", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2))
    held = lambda name: F.when(F.col("from") == 1, F.col(f"{name}1")).otherwise(F.col(f"{name}0"))
    splits = (splits.withColumn("total", held("total")).withColumn("base", F.coalesce(F.sum("total").over(before), F.lit(0)))
              .withColumn("next", F.min(F.when(F.col("base") + held("least") <= 0, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))))
    # The text after the last object counts as one more end; without that, the array isn't closed.
    broken = F.raise_error(F.concat(F.lit("not an array of JSON objects: "), "file"))
    whole = F.sum("total").over(Window.partitionBy("file")) == -1
    splits = splits.withColumn("base", F.when(whole, F.col("base")).otherwise(broken))
    placed = (counted.join(splits.select("file", "start", "from", "base", "next"), ["file", "start"])
              .withColumn("ends", (F.col("base") + held("depth") == 0).cast("int"))
              .withColumn("object", F.coalesce(F.sum("ends").over(earlier), F.lit(0))).withColumn("open", F.col("object") == F.sum("ends").over(split)))
    # What follows a split's last whole object belongs to the first object that ends in a later one.
    parts = F.transform(F.array_sort(F.collect_list(F.struct("start", "pos", "value"))), lambda part: part["value"])
    texts = (placed.groupBy("file", F.when(F.col("open"), F.col("next")).otherwise(F.col("start")).alias("split"), F.when(F.col("open"), 0).otherwise(F.col("object")).alias("object"))
             .agg(F.array_join(parts, "}").alias("text")))
    last = F.col("split").isNull()
    lead = r"^\s*[\[,]\s*(?=\{)"
    return (texts.withColumn("text", F.when(last & F.col("text").rlike(r"^\s*(\[\s*)?\]\s*$"), F.lit(None)).when(~last & F.col("text").rlike(lead), F.concat(
        F.regexp_replace("text", lead, ""), F.lit("}"))).otherwise(broken)).where("text is not null").select("text"))
