"""Vocabulary jobs: drift, alignment, universal and exclusive items, first-seen codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import vocab as V
from tripcast.plans import _load
from tripcast.plans.summaries import ITEM_FIELDS
from tripcast.session import run_folder
from tripcast.sources.publish import publish

DEPT_COMPANY = {"department": "department_description", "company": "company_code"}


def vocab_union(spark: SparkSession, base: str) -> DataFrame:
    return V.vocab_union(_load.lines(spark, base, codes=True), DEPT_COMPANY)


def vocab_intersect(spark: SparkSession, base: str) -> DataFrame:
    return V.vocab_intersect(_load.lines(spark, base, codes=True), DEPT_COMPANY)


def vocab_drift(spark: SparkSession, base: str) -> DataFrame:
    fields = {"department": "department_description", "fineline": "fineline_number", "company": "company_code"}
    return V.vocab_drift(_load.lines(spark, base, codes=True), fields)


def align_test_vocabulary(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Lines whose department and company occur in both exports, published with a report of the values that don't."""
    coded = _load.lines(spark, base, codes=True, columns=["department_description"])
    kept = V.align_vocab(coded, ["department_description", "company_code"])
    kept = kept.select("split", "line_id", "visit_number", "department_description", "company_code")
    tables = {"drift": V.vocab_drift(coded, DEPT_COMPANY), "lines": kept}
    return publish(out or run_folder(spark, "aligned_scans"), tables, ("split",))["lines"]


def alignment_drift_report(spark: SparkSession, base: str) -> DataFrame:
    return V.vocab_drift(_load.lines(spark, base, codes=True), DEPT_COMPANY)


def universal_items(spark: SparkSession, base: str) -> DataFrame:
    return V.universal_values(_load.train_lines(spark, base, codes=True), ITEM_FIELDS)


def exclusive_items(spark: SparkSession, base: str) -> DataFrame:
    return V.exclusive_items(_load.train_lines(spark, base, codes=True), ITEM_FIELDS)


def first_seen_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    fields = {"department_description": "department_description", "fineline_number": "fineline_number",
              "company_code": "company_code"}
    return V.first_seen_vocabulary(_load.train_lines(spark, base, codes=True), fields)


def trip_type_codes(spark: SparkSession, base: str) -> DataFrame:
    return V.trip_type_codes(_load.train_lines(spark, base))
