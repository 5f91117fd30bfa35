"""The fixed list of trip classes and helpers to place values in class order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 38 trip classes of the labelled export, in numeric order; 999 is "other".
TRIP_CLASSES: list[int] = [3, 4, 5, 6, 7, 8, 9, 12, 14, 15] + list(range(18, 45)) + [999]

CLASS_INDEX: dict[int, int] = {c: i for i, c in enumerate(TRIP_CLASSES)}


def class_index(col: Column) -> Column:
    """Position of a trip class in TRIP_CLASSES (0-based); null when not a class."""
    expr = None
    for c, i in CLASS_INDEX.items():
        expr = F.when(col == c, F.lit(i)) if expr is None else expr.when(col == c, F.lit(i))
    return expr


def class_at(index: Column) -> Column:
    """Inverse of class_index: the trip class at a 0-based position."""
    return F.element_at(F.array(*[F.lit(c) for c in TRIP_CLASSES]), index.cast("int") + 1)


def score_columns(prefix: str = "trip_type_") -> list[str]:
    return [f"{prefix}{c}" for c in TRIP_CLASSES]
