"""Loading helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators.lines import with_codes
from tripcast.operators.vectors import shared_department_vocabulary
from tripcast.sources.scans import raw_scans, scan_lines


def lines(spark: SparkSession, base: str, splits=("train", "test"), by_visit: bool = False,
          codes: bool = False, columns: list[str] | None = None) -> DataFrame:
    if columns is not None and codes and "upc" not in columns:
        columns = [*columns, "upc"]
    df = scan_lines(spark, base, splits, by_visit=by_visit, columns=columns)
    return with_codes(df) if codes else df


def train_lines(spark: SparkSession, base: str, by_visit: bool = False, codes: bool = False,
                columns: list[str] | None = None) -> DataFrame:
    return lines(spark, base, ("train",), by_visit=by_visit, codes=codes, columns=columns)


def only(df: DataFrame, split: str) -> DataFrame:
    return df.where(F.col("split") == split)


def shared_departments(spark: SparkSession, base: str) -> list[str]:
    """Sorted departments found in both exports; copies of lines add none, so the rows are read as stored."""
    return shared_department_vocabulary(raw_scans(spark, base))
