"""Rank rows in a global order with a distributed radix sort.

The order's digits are taken from the least significant one.  Each pass is a stable counting sort: rows lie in blocks of
bounded size, every block counts its rows of each digit, and running totals over digits and blocks tell where each row
goes.  No task holds more than a block, however many rows share a digit, and each pass is written down, so a lost
executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.texts import staged

DIGIT_BITS = 12
MOST_ROWS = 1 << 20
BLOCKS = 256
LOWEST = -(1 << 63)


def digits(key: str, descending: bool, low: int | None, high: int | None, nulls: int) -> list[Column]:
    """The digits of a whole-number column, least significant first; nulls come after all numbers."""
    if low is None:
        return []
    if high - low < 1 << 63:
        value = F.lit(high) - F.col(key) if descending else F.col(key) - F.lit(low)
        bits = (high - low).bit_length()
    else:
        # Over the whole range, flipping the sign bit gives the order of unsigned numbers.
        value, bits = F.col(key).bitwiseXOR(F.lit(LOWEST)), 64
        value = F.bitwise_not(value) if descending else value
    out = [F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)) for at in range(0, bits, DIGIT_BITS)]
    out = [F.coalesce(d, F.lit(0)).cast("int") for d in out]
    return out + [F.col(key).isNull().cast("int")] if nulls else out


def counting_pass(rows: DataFrame, digit: Column, block: int) -> DataFrame:
    """Move every row behind all rows of smaller digits and behind earlier rows of its own digit."""
    rows = rows.withColumn("digit", digit)
    counts = rows.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = (F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")).alias("earlier")
    totals = counts.groupBy("digit").agg(F.sum("n").alias("n"))
    # At most one row a digit value: 4096.
    smaller = (F.sum("n").over(Window.orderBy("digit")) - F.col("n")).alias("smaller")
    turn = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place"))
    moved = rows.withColumn("turn", turn).join(counts.select("digit", "block", earlier), ["digit", "block"])
    moved = moved.join(F.broadcast(totals.select("digit", smaller)), "digit")
    place = F.col("smaller") + F.col("earlier") + F.col("turn") - 1
    return moved.select("row", place.alias("place"), F.floor(place / block).alias("block"))


def ranked(rows: DataFrame, order: list[tuple[str, bool]], name: str = "rank") -> DataFrame:
    """Add each row's place, from 1, in the order of whole-number columns, given as (column, descending).

    Nulls come last.  Rows equal in all columns of ``order`` get consecutive ranks, in any order among them.  A column
    already called ``name`` is replaced.
    """
    kept = [c for c in rows.columns if c != name]
    at = F.monotonically_increasing_id()
    rows = staged(rows.select(F.struct(*kept).alias("row"), at.alias("place"), F.shiftright(at, 33).alias("block")), "unsorted")
    facts = [f(F.col(f"row.{c}")) for c, _ in order for f in (F.min, F.max, lambda x: F.count_if(x.isNull()))]
    count, *facts = rows.agg(F.count(F.lit(1)), *facts).first()
    block = min(MOST_ROWS, max(1, -(-count // BLOCKS)))
    passes = [d for i, (c, down) in reversed(list(enumerate(order))) for d in digits(f"row.{c}", down, *facts[3 * i:3 * i + 3])]
    for digit in passes or [F.lit(0)]:
        rows = staged(counting_pass(rows, digit, block), "sorted")
    return rows.select("row.*", (F.col("place") + 1).alias(name))
