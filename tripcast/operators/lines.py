"""Line-level derivations: decoded barcodes, canonical days, quantities, sentinels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions import barcodes as B
from tripcast.functions.quantities import purchase, refund, total
from tripcast.functions.weekday import canonical_weekday, day_index, day_name, weekend_flag


def with_codes(lines: DataFrame) -> DataFrame:
    """Add standard_upc, company_code and product_code."""
    return B.with_barcodes(lines, "upc")


def enrich_barcodes(lines: DataFrame) -> DataFrame:
    return with_codes(lines).select("split", "line_id", "visit_number", "standard_upc",
                                    "company_code", "product_code")


def line_quantities(lines: DataFrame) -> DataFrame:
    q = F.col("scan_count")
    return lines.select("split", "line_id", "visit_number", "scan_count",
                        purchase(q).alias("purchase"), refund(q).alias("refund"), total(q).alias("total"))


def fill_missing_codes(lines: DataFrame, upc_fill: int = 0, department_fill: str = "MISSING",
                       fineline_fill: int = 9999, code_fill: int = 999) -> DataFrame:
    """Replace missing codes by sentinels and read decoded codes as integers."""
    coded = with_codes(lines)
    return coded.select(
        "split", "line_id",
        F.coalesce("upc", F.lit(upc_fill).cast("bigint")).alias("upc"),
        F.coalesce("department_description", F.lit(department_fill)).alias("department_description"),
        F.coalesce("fineline_number", F.lit(fineline_fill)).alias("fineline_number"),
        B.code_number(F.col("company_code"), code_fill).alias("company_num"),
        B.code_number(F.col("product_code"), code_fill).alias("product_num"))


def null_line_report(lines: DataFrame) -> DataFrame:
    upc_null = F.col("upc").isNull()
    dept_null = F.col("department_description").isNull()
    fine_null = F.col("fineline_number").isNull()
    return (lines.where(upc_null | dept_null | fine_null)
            .select("split", "line_id", "visit_number", "trip_type",
                    upc_null.alias("upc_null"), dept_null.alias("department_null"),
                    fine_null.alias("fineline_null")))


def visit_weekday_codes(lines: DataFrame) -> DataFrame:
    """Day of each visit, taken from its lowest line_id, as name, ordinals and weekend flag."""
    visits = lines.groupBy("split", "visit_number").agg(
        F.min_by(day_index(canonical_weekday(F.col("weekday"))), F.col("line_id")).alias("_di"))
    day = day_name(F.col("_di"))
    return visits.select(
        "split", "visit_number", day.alias("weekday"),
        day_index(day).alias("day_index"), (day_index(day) - 1).alias("day_index0"),
        weekend_flag(day).alias("weekend"))


def department_codes_fixed(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Code each line's department by its position in a fixed list (null name -> the null entry).

    The list is fixed and short, so it is broadcast.
    """
    vocab = codes.groupBy("department_description").agg(F.min("dept_code").alias("dept_code"))
    joined = lines.alias("l").join(
        F.broadcast(vocab.alias("v")),
        F.col("l.department_description").eqNullSafe(F.col("v.department_description")), "left")
    return joined.select("l.split", "l.line_id", "l.department_description", "v.dept_code")
