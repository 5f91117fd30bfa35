"""Per-visit and per-class summaries of the scan lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import aggregates as A
from tripcast.operators import baskets as B
from tripcast.operators import calendar as C
from tripcast.plans import _load
from tripcast.session import run_folder
from tripcast.sources.publish import publish
from tripcast.sources.scans import raw_scans

ITEM_FIELDS = {"department_description": "department_description", "fineline_number": "fineline_number",
               "company_code": "company_code", "product_code": "product_code"}


def visit_totals(spark: SparkSession, base: str) -> DataFrame:
    return A.visit_totals(_load.lines(spark, base, by_visit=True, columns=["scan_count"]))


def visit_attributes(spark: SparkSession, base: str) -> DataFrame:
    return A.visit_attributes(_load.train_lines(spark, base, by_visit=True))


def visit_measures(spark: SparkSession, base: str) -> DataFrame:
    return A.visit_measures(_load.train_lines(spark, base, by_visit=True, columns=["trip_type", "scan_count"]))


def class_mean_units(spark: SparkSession, base: str) -> DataFrame:
    return A.class_mean_units(_load.train_lines(spark, base, by_visit=True, columns=["trip_type", "scan_count"]))


def class_visit_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.class_visit_counts(_load.train_lines(spark, base))


def class_feature_medians(spark: SparkSession, base: str) -> DataFrame:
    return A.class_feature_medians(visit_measures(spark, base))


def item_line_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.item_line_counts(_load.train_lines(spark, base, codes=True))


def top_items(spark: SparkSession, base: str) -> DataFrame:
    return A.top_items(_load.train_lines(spark, base, codes=True), ITEM_FIELDS)


def class_item_sets(spark: SparkSession, base: str) -> DataFrame:
    fields = {"department": "department_description", "company": "company_code"}
    return A.class_item_sets(_load.train_lines(spark, base, codes=True), fields)


def visit_item_sets(spark: SparkSession, base: str) -> DataFrame:
    fields = {"department": "department_description", "fineline": "fineline_number", "company": "company_code"}
    return A.visit_item_sets(_load.lines(spark, base, by_visit=True, codes=True), fields)


def item_class_spread(spark: SparkSession, base: str) -> DataFrame:
    return A.item_class_spread(_load.train_lines(spark, base, codes=True), ITEM_FIELDS)


def class_item_breadth(spark: SparkSession, base: str) -> DataFrame:
    return A.class_item_breadth(_load.train_lines(spark, base, codes=True), ITEM_FIELDS)


def class_department_pivot(spark: SparkSession, base: str) -> DataFrame:
    return A.class_department_pivot(_load.train_lines(spark, base))


def class_department_presence(spark: SparkSession, base: str) -> DataFrame:
    return A.class_department_presence(_load.train_lines(spark, base))


def daily_department_sales(spark: SparkSession, base: str) -> DataFrame:
    """Visits and units per calendar day and department; the days come from the order of visits and their weekdays."""
    lines = _load.lines(spark, base, by_visit=True, columns=["scan_count", "department_description"])
    return C.daily_department_sales(lines, C.weekday_runs(raw_scans(spark, base)))


def item_catalogue(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One row per barcode with its codes, usual department and fineline, reach and sales; published in ``out``."""
    lines = _load.lines(spark, base, columns=["upc", "scan_count", "department_description", "fineline_number"])
    return publish(out or run_folder(spark, "item_catalogue"), {"items": B.item_catalogue(lines)})["items"]


def frequent_fineline_rules(spark: SparkSession, base: str, support: str = "0.01", confidence: str = "0.5") -> DataFrame:
    """Which finelines are bought together: association rules over the baskets of both exports."""
    baskets = B.fineline_baskets(raw_scans(spark, base))
    work = run_folder(spark, "fineline_rules")
    sets, total = B.frequent_sets(publish(f"{work}/baskets", {"baskets": baskets})["baskets"], support)
    return B.rules(publish(f"{work}/sets", {"sets": sets})["sets"], total, confidence)
