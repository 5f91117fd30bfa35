"""Day names: canonical spelling, Monday-first ordinals and the weekend flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Monday first; a stored day may also be spelled with its first three letters.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKEND = ["Saturday", "Sunday"]


def canonical_weekday(col: Column) -> Column:
    """Canonical day name of stored text, trimmed and compared without case; else null."""
    key = F.lower(F.trim(col))
    expr = None
    for name in DAY_NAMES:
        cond = key.isin(name.lower(), name[:3].lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def day_index(day: Column) -> Column:
    """1 for Monday ... 7 for Sunday, from a canonical day name; null otherwise."""
    expr = None
    for i, name in enumerate(DAY_NAMES, start=1):
        expr = F.when(day == name, F.lit(i)) if expr is None else expr.when(day == name, F.lit(i))
    return expr


def day_name(index: Column) -> Column:
    """Inverse of day_index."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), index)


def weekend_flag(day: Column) -> Column:
    """1 for Saturday and Sunday, 0 for any other or unknown day."""
    return F.when(day.isin(*WEEKEND), F.lit(1)).otherwise(F.lit(0))
