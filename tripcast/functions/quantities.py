"""Signed scan quantities split into units bought, units returned and total units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def purchase(scan_count: Column) -> Column:
    """max(q, 0); null stays null."""
    return F.when(scan_count.isNotNull(), F.greatest(scan_count, F.lit(0)))


def refund(scan_count: Column) -> Column:
    """max(-q, 0); null stays null."""
    return F.when(scan_count.isNotNull(), F.greatest(-scan_count, F.lit(0)))


def total(scan_count: Column) -> Column:
    return F.abs(scan_count)


def with_quantities(df, col: str = "scan_count"):
    q = F.col(col)
    return df.withColumns({"purchase": purchase(q), "refund": refund(q), "total": total(q)})


def bigint_sum(col: Column) -> Column:
    """Sum that is 0 rather than null over no values."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")
