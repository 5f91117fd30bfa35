"""Barcode decoding as column expressions.

A scanned barcode arrives without its check digit and without leading zeros.
The job restores the check digit, pads to the 12-digit standard form and cuts
out the company and product parts.  Everything is integer and string
arithmetic that stays inside generated code; no per-row Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "missing"
_MAX_DIGITS = 19  # a BIGINT has at most 19 decimal digits


def is_missing(upc: Column) -> Column:
    """Null and 0 both mean 'no barcode'."""
    return upc.isNull() | (upc == 0)


def digit_count(upc: Column) -> Column:
    """Decimal digits of the barcode without leading zeros; missing counts as 1."""
    return F.when(is_missing(upc), F.lit(1)).otherwise(F.length(F.abs(upc).cast("string")))


def _int_div(v: Column, d: int) -> Column:
    """Exact integer division of a BIGINT column (plain / would go through DOUBLE)."""
    return F.call_function("div", v, F.lit(d))


def check_digit(upc: Column) -> Column:
    """Check digit: digits weighted 3, 1, 3, ... from the right; (-sum) mod 10."""
    v = F.abs(upc)
    total = None
    for k in range(_MAX_DIGITS):
        digit = (_int_div(v, 10 ** k) if k else v) % 10
        term = digit * (3 if k % 2 == 0 else 1)
        total = term if total is None else total + term
    return F.pmod(-total, F.lit(10)).cast("int")


def standard_upc(upc: Column) -> Column:
    """The barcode with its check digit, left-padded with zeros to 12 characters.

    A 13-character result is kept whole (plain lpad would truncate it).
    """
    full = F.concat(F.abs(upc).cast("string"), check_digit(upc).cast("string"))
    padded = F.lpad(full, F.greatest(F.lit(12), F.length(full)), F.lit("0"))
    return F.when(is_missing(upc), F.lit(MISSING)).otherwise(padded)


def _slices(std: Column) -> tuple[Column, Column]:
    long_form = F.length(std) == 13
    short_form = std.startswith("000000")
    company = (F.when(long_form, F.substring(std, 3, 5))
               .when(short_form, F.substring(std, 7, 3))
               .otherwise(F.substring(std, 2, 5)))
    product = (F.when(long_form, F.substring(std, 8, 5))
               .when(short_form, F.substring(std, 10, 2))
               .otherwise(F.substring(std, 7, 5)))
    return company, product


def company_code(upc: Column) -> Column:
    company, _ = _slices(standard_upc(upc))
    return F.when(is_missing(upc), F.lit(MISSING)).otherwise(company)


def product_code(upc: Column) -> Column:
    _, product = _slices(standard_upc(upc))
    return F.when(is_missing(upc), F.lit(MISSING)).otherwise(product)


def with_barcodes(df, upc: str = "upc"):
    """Add standard_upc, company_code and product_code next to a barcode column."""
    std = standard_upc(F.col(upc))
    df = df.withColumn("standard_upc", std)
    company, product = _slices(F.col("standard_upc"))
    missing = is_missing(F.col(upc))
    return (df.withColumn("company_code", F.when(missing, F.lit(MISSING)).otherwise(company))
              .withColumn("product_code", F.when(missing, F.lit(MISSING)).otherwise(product)))


def code_number(code: Column, missing_value: int = 999) -> Column:
    """A decoded code read as a decimal integer; 'missing' becomes a sentinel."""
    return F.when(code == MISSING, F.lit(missing_value).cast("bigint")).otherwise(code.cast("bigint"))
