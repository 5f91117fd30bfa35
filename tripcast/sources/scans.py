"""Scan exports, declared schemas, and the de-duplicated line table.

The till export is sent in blocks and some blocks arrive twice, so a line
(``line_id`` within its export) may be stored more than once.  Copies are
identical rows; every job counts each line once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions.classes import TRIP_CLASSES

SCAN_TRAIN_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("trip_type", T.IntegerType()),
    T.StructField("visit_number", T.LongType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("upc", T.LongType()),
    T.StructField("scan_count", T.IntegerType()),
    T.StructField("department_description", T.StringType()),
    T.StructField("fineline_number", T.IntegerType()),
])
SCAN_TEST_SCHEMA = T.StructType([f for f in SCAN_TRAIN_SCHEMA.fields if f.name != "trip_type"])

LINE_COLUMNS = ["split", "line_id", "trip_type", "visit_number", "weekday", "upc", "scan_count",
                "department_description", "fineline_number"]
RAW_COLUMNS = [c for c in LINE_COLUMNS if c not in ("split", "line_id")]

TRIP_SCORES_SCHEMA = T.StructType(
    [T.StructField("visit_number", T.LongType())]
    + [T.StructField(f"trip_type_{c}", T.DoubleType()) for c in TRIP_CLASSES])

DEPARTMENT_CODES_SCHEMA = T.StructType([
    T.StructField("dept_code", T.IntegerType()),
    T.StructField("department_description", T.StringType()),
])

#: Scan lines of one partition, about 50 MB in memory while copies are removed.
LINES_PER_PART = 250_000

EXPORTS = {"train": "scan_train", "test": "scan_test"}


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with a declared schema (no inference)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').csv(path)
    return reader.format(fmt).load(path)


def read_export(spark: SparkSession, base: str, split: str, fmt: str = "parquet") -> DataFrame:
    """One raw export with its split label; the unlabelled export gets a null trip_type."""
    labelled = split == "train"
    df = read_table(spark, table_path(base, EXPORTS[split]),
                    SCAN_TRAIN_SCHEMA if labelled else SCAN_TEST_SCHEMA, fmt)
    if not labelled:
        df = df.withColumn("trip_type", F.lit(None).cast("int"))
    return df.withColumn("split", F.lit(split)).select(*LINE_COLUMNS)


def read_scans_csv(spark: SparkSession, path: str, split: str) -> DataFrame:
    """A headered CSV export with the split label; empty fields are null.

    Code columns may be written as decimals (``1000.0``) by spreadsheet tools,
    so they are read as DOUBLE and cast to their integer types.
    """
    labelled = split == "train"
    target = SCAN_TRAIN_SCHEMA if labelled else SCAN_TEST_SCHEMA
    loose = T.StructType([T.StructField(f.name, T.DoubleType() if isinstance(f.dataType, (T.LongType, T.IntegerType))
                                        else f.dataType) for f in target.fields])
    df = spark.read.schema(loose).option("header", True).option("escape", '"').csv(path)
    df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    if not labelled:
        df = df.withColumn("trip_type", F.lit(None).cast("int"))
    return df.withColumn("split", F.lit(split)).select(*LINE_COLUMNS)


def raw_scans(spark: SparkSession, base: str, splits=("train", "test")) -> DataFrame:
    """Both exports as stored (copies included), with a split column."""
    frames = [read_export(spark, base, s) for s in splits]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """The rows partitioned by ``keys``, into more partitions the more rows there are.

    A task's memory then follows from LINES_PER_PART.  Spark's own choice goes by compressed bytes, which scan lines have
    so few of that millions of them would meet in one task.
    """
    parts = math.ceil(df.count() / LINES_PER_PART)
    return df.repartition(parts, *keys) if parts > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def distinct_lines(df: DataFrame, by_visit: bool = False, strict: bool = False) -> DataFrame:
    """Keep each (split, line_id) once.

    Re-sent copies are identical rows, so ``distinct`` removes them without
    per-key buffers.  The rows are partitioned first: nearly all differ, so a
    task that reads a file would only fill its memory by combining them.
    ``strict`` keys on (split, line_id) alone, for raw input that may break
    that promise.  With ``by_visit`` the partitions hold whole visits, so the
    de-duplication and every later per-visit aggregation share one shuffle.
    """
    df = dealt(df, "split", "visit_number" if by_visit else "line_id")
    if strict:
        return df.dropDuplicates(["split", "visit_number", "line_id"] if by_visit else ["split", "line_id"])
    return df.distinct()


def scan_lines(spark: SparkSession, base: str, splits=("train", "test"), by_visit: bool = False,
               columns: list[str] | None = None) -> DataFrame:
    """The de-duplicated line table of the chosen exports.

    With ``columns`` only those (plus split, line_id and visit_number) are
    read and de-duplicated; since copies are identical rows, any projection
    that keeps line_id de-duplicates exactly, and the scan stays pruned.
    """
    raw = raw_scans(spark, base, splits)
    if columns is not None:
        keep = ["split", "line_id", "visit_number"] + [c for c in columns if c not in ("split", "line_id", "visit_number")]
        raw = raw.select(*keep)
    return distinct_lines(raw, by_visit=by_visit)


def read_trip_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, table_path(base, "trip_scores"), TRIP_SCORES_SCHEMA)


def read_department_codes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, table_path(base, "department_codes"), DEPARTMENT_CODES_SCHEMA)
