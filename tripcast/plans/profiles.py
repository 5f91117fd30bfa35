"""Data-quality profiles of the exports and the score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import calendar as C
from tripcast.operators import profile as P
from tripcast.plans import _load
from tripcast.plans.summaries import visit_measures
from tripcast.sources.scans import (EXPORTS, RAW_COLUMNS, raw_scans, read_department_codes, read_table,
                                    read_trip_scores, table_path, SCAN_TEST_SCHEMA, SCAN_TRAIN_SCHEMA)

STORED_COLUMNS = ["line_id", *RAW_COLUMNS]
NUMERIC_COLUMNS = ["trip_type", "upc", "scan_count", "fineline_number"]


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    tables = {
        "scan_train": read_table(spark, table_path(base, EXPORTS["train"]), SCAN_TRAIN_SCHEMA),
        "scan_test": read_table(spark, table_path(base, EXPORTS["test"]), SCAN_TEST_SCHEMA),
        "trip_scores": read_trip_scores(spark, base),
        "department_codes": read_department_codes(spark, base),
    }
    return P.table_profile(tables)


def column_cardinalities(spark: SparkSession, base: str) -> DataFrame:
    return P.column_cardinalities(_load.lines(spark, base), RAW_COLUMNS)


def approx_column_cardinalities(spark: SparkSession, base: str) -> DataFrame:
    return P.approx_column_cardinalities(raw_scans(spark, base), RAW_COLUMNS)


def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    return P.numeric_summary(_load.lines(spark, base), NUMERIC_COLUMNS)


def missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return P.missing_profile(_load.lines(spark, base), STORED_COLUMNS)


def missing_by_class(spark: SparkSession, base: str) -> DataFrame:
    return P.missing_by_class(_load.train_lines(spark, base))


def barcode_length_profile(spark: SparkSession, base: str) -> DataFrame:
    return P.barcode_length_profile(_load.lines(spark, base, columns=["upc"]))


def basket_size_histogram(spark: SparkSession, base: str) -> DataFrame:
    return P.basket_size_histogram(_load.lines(spark, base, by_visit=True))


def class_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return P.class_box_stats(visit_measures(spark, base))


def pair_histograms(spark: SparkSession, base: str) -> DataFrame:
    return P.pair_histograms(visit_measures(spark, base))


def fineline_department_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return P.fineline_department_conflicts(_load.lines(spark, base))


def weekday_runs(spark: SparkSession, base: str) -> DataFrame:
    return C.weekday_runs(raw_scans(spark, base))


def class_outlier_visits(spark: SparkSession, base: str) -> DataFrame:
    return P.class_outlier_visits(_load.train_lines(spark, base))


def approx_basket_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return P.approx_basket_size_quantiles(visit_measures(spark, base))
