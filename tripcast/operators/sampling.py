"""Reproducible splits, folds and class rebalancing by MD5 draws.

Every draw is u(text) of a seed and a key, so the result does not depend on
partitioning or row order, and any engine with MD5 reproduces it.  Ranks
inside a class are computed per range of u (u is uniform, so equal-width
ranges are balanced), never by one task per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.hashing import keyed_uniform
from tripcast.operators import ranking


def holdout_part(seed: int = 42, train: float = 0.6, validation: float = 0.2) -> F.Column:
    """The part of a visit; it follows from the visit number alone."""
    u = keyed_uniform(seed, F.col("visit_number"))
    return (F.when(u < train, F.lit("train")).when(u < train + validation, F.lit("validation"))
            .otherwise(F.lit("holdout")))


def holdout_split(visits: DataFrame, seed: int = 42, train: float = 0.6, validation: float = 0.2) -> DataFrame:
    return visits.select("visit_number", "trip_type", holdout_part(seed, train, validation).alias("part"))


def tuning_subsample(visits: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return visits.where(keyed_uniform(seed, F.col("visit_number")) < fraction).select("visit_number", "trip_type")


def _rank_by_draw(visits: DataFrame, seed: int, buckets: int | None) -> DataFrame:
    n = buckets or ranking.BUCKETS
    d = visits.withColumn("_u", keyed_uniform(seed, F.col("visit_number")))
    return ranking.ranked(d, ["trip_type"], ["_u", "visit_number"], ranking.uniform_bucket(F.col("_u"), n))


def stratified_folds(visits: DataFrame, k: int = 5, seed: int = 42, buckets: int | None = None) -> DataFrame:
    """Fold = (rank of u within the class - 1) mod k, so class fold sizes differ by at most one."""
    r = _rank_by_draw(visits, seed, buckets)
    return r.select("visit_number", "trip_type", ((F.col("rank") - 1) % k).cast("int").alias("fold"))


def class_sizes(visits: DataFrame) -> DataFrame:
    return visits.groupBy("trip_type").agg(F.count(F.lit(1)).alias("n"))


def random_undersample(visits: DataFrame, seed: int = 42, buckets: int | None = None) -> DataFrame:
    """Keep the n_min first visits of every class in u order."""
    n_min = class_sizes(visits).agg(F.min("n")).first()[0]
    if n_min is None:
        return visits.select("visit_number", "trip_type").limit(0)
    r = _rank_by_draw(visits, seed, buckets)
    return r.where(F.col("rank") <= n_min).select("visit_number", "trip_type")


def _draw_index(total: int, classes: list[tuple[int, int, int]]) -> F.Column:
    """Map a draw id in [0, total) to its class through the per-class draw offsets."""
    expr = None
    for c, start, _ in classes:
        expr = F.when(F.col("id") >= start, F.lit(c)) if expr is None else F.when(F.col("id") >= start, F.lit(c)).otherwise(expr)
    return expr


def random_oversample(visits: DataFrame, seed: int = 42, buckets: int | None = None) -> DataFrame:
    """Every visit once (copy 0), plus n_max - n_c draws with replacement per class.

    Draw j of class c repeats the class visit of rank 1 + floor(u('<seed>:<c>:<j>') * n_c),
    ranks by ascending visit number.  Draws are generated by a distributed
    range, not per class.
    """
    spark = visits.sparkSession
    sizes = sorted((r["trip_type"], r["n"]) for r in class_sizes(visits).collect())
    originals = visits.select("trip_type", F.lit(0).alias("copy"), "visit_number")
    if not sizes:
        return originals
    n_max = max(n for _, n in sizes)
    layout, start = [], 0
    for c, n in sizes:
        layout.append((c, start, n))
        start += n_max - n
    total = start
    if total == 0:
        return originals
    bucket = ranking.quantile_bucket(visits, "visit_number", buckets)
    ranked = ranking.ranked(visits, ["trip_type"], ["visit_number"], bucket)
    size_map = F.create_map(*[x for c, _, n in layout for x in (F.lit(c), F.lit(n))])
    start_map = F.create_map(*[x for c, s, _ in layout for x in (F.lit(c), F.lit(s))])
    draws = spark.range(0, total).withColumn("trip_type", _draw_index(total, [l for l in layout if n_max - l[2] > 0]))
    draws = draws.withColumn("copy", (F.col("id") - F.element_at(start_map, F.col("trip_type")) + 1).cast("int"))
    n_c = F.element_at(size_map, F.col("trip_type"))
    draws = draws.withColumn("rank", (F.floor(keyed_uniform(seed, F.col("trip_type"), F.col("copy")) * n_c) + 1)
                             .cast("bigint"))
    picked = draws.join(ranked.select("trip_type", "rank", "visit_number"), ["trip_type", "rank"])
    return originals.unionByName(picked.select("trip_type", "copy", "visit_number"))
