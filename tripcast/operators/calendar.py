"""The calendar behind the visits: runs of visits on one day, and sales per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.quantities import bigint_sum, purchase, refund
from tripcast.functions.weekday import canonical_weekday, day_index, day_name
from tripcast.operators.ranking import search

#: Visit numbers are divided by two to these powers, one after the other, to join runs of ever larger ranges.
RANGES = (12, 24)


def joined_runs(runs: DataFrame, *ranges: str) -> DataFrame:
    """Join neighbouring runs of one day, within each range if ``ranges`` are given."""
    order = Window.partitionBy(*ranges).orderBy("first_visit")
    begins = (~F.col("day").eqNullSafe(F.lag("day").over(order))).cast("int")
    run = runs.withColumn("begins", begins).withColumn("run_number", F.sum("begins").over(order))
    return run.groupBy(*ranges, "run_number").agg(
        F.min("day").alias("day"), F.min("first_visit").alias("first_visit"), F.max("last_visit").alias("last_visit"),
        F.sum("visits").alias("visits"))


def weekday_runs(lines: DataFrame) -> DataFrame:
    """Runs of visits on the same day in visit-number order over both exports; visits of unknown days are left out.

    A visit's day is that of its lowest line.  Lines are shuffled once, by ranges of visit numbers, and each range is
    reduced to its few runs before these are joined, so repeated lines need no removal and no task sorts all visits.
    """
    first = F.col("line_id") * 2 + (F.col("split") == "test").cast("int")
    lines = lines.select("visit_number", first.alias("turn"), day_index(canonical_weekday(F.col("weekday"))).alias("day"),
                         F.shiftright("visit_number", RANGES[0]).alias("range")).repartition("range")
    visits = lines.groupBy("range", "visit_number").agg(F.min_by("day", "turn").alias("day")).where(F.col("day").isNotNull())
    runs = joined_runs(visits.select("range", "day", F.col("visit_number").alias("first_visit"),
                                     F.col("visit_number").alias("last_visit"), F.lit(1).alias("visits")), "range")
    for bits in RANGES[1:]:
        runs = joined_runs(runs.withColumn("range", F.shiftright("first_visit", bits)), "range")
    return joined_runs(runs).select(F.col("run_number").cast("bigint"), day_name(F.col("day")).alias("weekday"),
                                    "first_visit", "last_visit", F.col("visits").cast("bigint"))


def daily_department_sales(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Visits and units per day and department.  Days are numbered from 1; visits before the first known day belong to it.

    The days, far fewer than the visits, pass through the driver.
    """
    days = runs.select("run_number", "weekday", "first_visit").orderBy("run_number").collect()
    day = F.greatest(F.lit(1), search(F.col("visit_number"), [d["first_visit"] - 1 for d in days], 0)).cast("bigint")
    q = F.col("scan_count")
    baskets = lines.groupBy("visit_number", "department_description").agg(
        bigint_sum(purchase(q)).alias("purchase"), bigint_sum(refund(q)).alias("refund"))
    sales = baskets.groupBy(day.alias("day_number"), "department_description").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("purchase").alias("purchase"), F.sum("refund").alias("refund"))
    names = F.array(*[F.lit(d["weekday"]) for d in days]).cast("array<string>")
    return sales.select("day_number", F.get(names, (F.col("day_number") - 1).cast("int")).alias("weekday"), "department_description",
                        "visits", "purchase", "refund")
