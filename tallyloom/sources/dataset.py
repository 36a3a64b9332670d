"""Open a shop dataset folder: tables by name, read lazily with declared schemas.

A dataset is a folder holding one Parquet file or folder (or a CSV file) per
table, named after the table.  Missing tables are reported as absent rather
than failing, so reconciliation rules that need them can report SKIP.

Two clean views are shared by most jobs:

* ``orders()``  one row per order_id, the version with the greatest updated_at
  (the raw export re-sends an order whenever its status changes);
* ``lines()``   order lines with exact repeats of a line_item_id kept once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.operators.versions import distinct_by_key, latest_per_key
from tallyloom.sources.json_files import read_json_rows
from tallyloom.sources.schemas import ORDERED_TABLES, SHOP_SCHEMAS


COMPILED_METHOD_BYTES = 8000  # HotSpot only interprets methods of more bytecode


class MissingTable(LookupError):
    """Raised when a job needs a table the dataset does not hold."""

    def __init__(self, name: str):
        super().__init__(f"table not found: {name}")
        self.name = name


def _read_one(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    schema = SHOP_SCHEMAS.get(name)
    candidates = [(f"{root}/{name}.parquet", "parquet"), (f"{root}/{name}", "parquet"),
                  (f"{root}/{name}.csv", "csv"), (f"{root}/{name}.json", "json")]
    if schema is None:
        candidates = candidates[:2]  # text formats need a declared schema
    for path, fmt in candidates:
        try:
            if fmt == "parquet":
                reader = spark.read.schema(schema) if schema is not None else spark.read
                return reader.parquet(path)
            if fmt == "json":
                return read_json_rows(spark, path, schema)
            return read_csv_table(spark, path, name)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                continue
            raise
    return None


def file_order_seq(raw: DataFrame, column: str = "row_seq") -> DataFrame:
    """Number rows read from files 0, 1, 2, ... in file order (path, then position).

    Each row carries its file path and the start of the split it was read
    from; within a split, ``monotonically_increasing_id`` grows with the
    position.  One small table with a row per split gives each split its
    first id and row count; a running count over the splits in (path, start)
    order gives each split its offset.  The split table has one row per
    file block, so its window stays small however many rows the files hold.
    The ids are recomputed identically when a task is retried, because they
    depend only on the split a task reads; still, store the result as Parquet
    once so the numbering is fixed for every later read.
    """
    tagged = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_start"),
                        F.monotonically_increasing_id().alias("_pos"))
    splits = tagged.groupBy("_file", "_start").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_start", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(offsets, ["_file", "_start"])
    return numbered.select(*raw.columns, (F.col("_offset") + F.col("_pos") - F.col("_first")).alias(column))


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV export with a header using the declared schema.

    Ordered tables that come without ``row_seq`` get one from file order
    (``file_order_seq``), so first/last/previous keep their meaning across
    several files and splits.  ``multi_line`` keeps quoted line breaks inside
    fields, which makes each file one task; exports without them can pass
    False and be split across tasks.
    """
    schema = SHOP_SCHEMAS[name]
    header = spark.read.option("header", True).csv(path).columns
    fields = [f for f in schema.fields if f.name in header]
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
           .schema(T.StructType(fields)).csv(path))
    if name in ORDERED_TABLES and "row_seq" not in header:
        raw = file_order_seq(raw)
    return raw.select([F.col(f.name) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


class ShopDataset:
    """Lazy mapping from table name to DataFrame for one dataset folder."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self._tables: dict[str, DataFrame | None] = dict(tables or {})
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> ShopDataset:
        """A dataset made of DataFrames already in hand (tests, other readers)."""
        ds = cls(spark, "", tables)
        for name in SHOP_SCHEMAS:
            ds._tables.setdefault(name, None)
        return ds

    def has(self, name: str) -> bool:
        if name not in self._tables:
            self._tables[name] = _read_one(self.spark, self.root, name) if self.root else None
        return self._tables[name] is not None

    def table(self, name: str) -> DataFrame:
        if not self.has(name):
            raise MissingTable(name)
        return self._tables[name]

    def missing(self, names: Sequence[str]) -> list[str]:
        return [n for n in names if not self.has(n)]

    # Clean shared views -------------------------------------------------

    def orders(self, *columns: str) -> DataFrame:
        """Current orders: one row per order_id, the latest updated_at version.

        Pass the columns a job needs; only those (plus the key and version)
        are read and shuffled.  With no columns every column is kept.
        """
        cols = list(columns) or [c for c in self.table("shop_orders").columns
                                 if c not in ("order_id", "updated_at")]
        cols = [c for c in cols if c not in ("order_id", "updated_at")]
        key = "orders:" + ",".join(cols)
        if key not in self._derived:
            table = self.table("shop_orders")
            keep = [c for c in table.columns if c in ("order_id", "updated_at", *cols)]
            self._derived[key] = latest_per_key(table.select(*keep), ["order_id"], "updated_at")
        return self._derived[key]

    def lines(self) -> DataFrame:
        """Order lines with repeated line_item_id rows kept once."""
        if "lines" not in self._derived:
            self._derived["lines"] = distinct_by_key(self.table("order_lines"), ["line_item_id"])
        return self._derived["lines"]

    def email_events(self) -> DataFrame:
        """Email events with twice-delivered event_id rows kept once."""
        if "email_events" not in self._derived:
            self._derived["email_events"] = distinct_by_key(self.table("email_events"), ["event_id"])
        return self._derived["email_events"]


def open_dataset(spark: SparkSession, root: str) -> ShopDataset:
    """Open the dataset folder ``root``; nothing is read until a job asks.

    Months, days and hours are those of UTC, so the session's time zone is set to it.  Wide
    tables make generated methods longer than the JVM compiles, which then run many times slower;
    with the limit set here, Spark splits them.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", COMPILED_METHOD_BYTES)
    return ShopDataset(spark, root)
