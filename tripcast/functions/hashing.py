"""Reproducible uniform numbers from MD5, independent of partitioning and order.

u(t) is the first 8 hex digits of MD5(t) read as an integer and divided by
2^32, so any engine with MD5 can recompute the same draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(text: Column) -> Column:
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def keyed_uniform(seed, *parts) -> Column:
    """u('<seed>:<part1>:<part2>...'); parts are columns or literals."""
    pieces = [F.lit(str(seed))]
    for p in parts:
        pieces.append(F.lit(":"))
        pieces.append(p.cast("string") if isinstance(p, Column) else F.lit(str(p)))
    return uniform(F.concat(*pieces))
