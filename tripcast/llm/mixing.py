"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is a stream of its documents in hash order, repeated as often as
its target asks and cut into blocks of equal length.  The tree halves the
output shards again and again; at every node a multivariate-hypergeometric
draw decides how many blocks of each source go left.  Quotas are exact, no
block is dealt twice, and any task can replay the path of its own blocks from
the seed, so nothing but one row per source is shared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.texts import WORD, staged

#: Hash ranges per source within which running sizes are summed.
RANGES = 1024
#: numpy draws hypergeometric numbers up to this population.
LARGEST_DRAW = 1_000_000_000


def capped_targets(sizes: list[int], weights: list[float], budget: float, cap: float) -> list[float]:
    """Share ``budget`` by weight; none gets more than ``cap`` times its size, the excess is shared again."""
    targets = [0.0] * len(sizes)
    free = [i for i, n in enumerate(sizes) if n > 0]
    while free:
        unit = budget / sum(weights[i] for i in free)
        above = [i for i in free if weights[i] * unit > cap * sizes[i]]
        if not above:
            for i in free:
                targets[i] = weights[i] * unit
            break
        for i in above:
            targets[i] = float(cap * sizes[i])
            budget -= targets[i]
        free = [i for i in free if i not in set(above)]
    return targets


class SplittingTree:
    """Deals the blocks of each source to shards; equal arguments give equal answers everywhere."""

    def __init__(self, quotas: list[int], shards: int, seed: int):
        self.quotas, self.shards, self.seed = np.array(quotas, dtype="int64"), shards, seed
        self.drawn: dict[tuple[int, int], np.ndarray] = {}

    def _bound(self, shard: int) -> int:
        return int(self.quotas.sum()) * shard // self.shards

    def _left(self, counts: np.ndarray, low: int, middle: int, high: int) -> np.ndarray:
        if (low, high) not in self.drawn:
            take, total = self._bound(middle) - self._bound(low), int(counts.sum())
            if total < LARGEST_DRAW:
                rng = np.random.default_rng([self.seed, low, high])
                took = rng.multivariate_hypergeometric(counts, take, method="marginals")
            else:  # spread around the mean is below one part in ten thousand here
                took = np.array([int(c) * take // total for c in counts])
                spare = np.flatnonzero(took < counts)[:take - int(took.sum())]
                took[spare] += 1
            self.drawn[low, high] = took
        return self.drawn[low, high]

    def shard_of(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The shard of block number ``block`` of source number ``source``."""
        out = np.zeros(len(block), dtype="int64")
        todo = [(0, self.shards, self.quotas, np.arange(len(block)), block)] if len(block) else []
        while todo:
            low, high, counts, rows, rank = todo.pop()
            if high - low == 1:
                out[rows] = low
                continue
            middle = (low + high) // 2
            left = self._left(counts, low, middle, high)
            goes = rank < left[source[rows]]
            if goes.any():
                todo.append((low, middle, left, rows[goes], rank[goes]))
            if not goes.all():
                stay = ~goes
                todo.append((middle, high, counts - left, rows[stay], rank[stay] - left[source[rows[stay]]]))
        return out


def mix_sources(docs: DataFrame, source: str, size: str, weights: tuple[float, ...], budget: float,
                cap: float, block: int = 2048, shard_blocks: int = 4096, seed: int = 0) -> DataFrame:
    """Draw a mixture of ``budget`` times the total size; one row per document comes back.

    Sources are taken by code point, null last, and weigh ``weights`` in turn.
    Added columns: ``source_size``, ``target`` (of the source), ``taken`` (size
    units of this document in the mix, repeats counted) and ``draws``, an array
    of (shard, position, size), one entry for each time the document is drawn.
    A source's last document is taken in part so that the target is met
    exactly.  Documents of null or zero size are never drawn.  Columns of the
    same names are replaced.  Equal rows are interchangeable; equal input gives
    equal output.  An empty table gives an empty result.
    """
    added = ("source_size", "target", "taken", "draws")
    docs = docs.select(*[c for c in docs.columns if c not in added])
    totals = docs.groupBy(source).agg(F.sum(F.coalesce(F.col(size), F.lit(0))).alias("n")).collect()
    totals = sorted(totals, key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [int(r["n"]) for r in totals]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], budget * sum(sizes), cap)
    quotas = [math.ceil(math.floor(t) / block) for t in targets]
    tree = SplittingTree(quotas or [0], max(1, math.ceil(sum(quotas) / shard_blocks)), seed)

    # One row per source.
    plan = docs.sparkSession.createDataFrame(
        [(r[0], i, sizes[i], targets[i]) for i, r in enumerate(totals)],
        f"_name {docs.schema[source].dataType.simpleString()}, _source int, _total bigint, _target double")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("_size"),
                       F.xxhash64(F.lit(seed), *docs.columns).alias("_hash"))
    rows = rows.join(plan, F.col(f"row.{source}").eqNullSafe(F.col("_name"))) \
               .withColumn("_range", F.pmod(F.shiftright("_hash", 40), F.lit(RANGES)))
    sums = rows.groupBy("_source", "_range").agg(F.sum("_size").alias("_sum"))
    before = Window.partitionBy("_source").orderBy("_range")
    sums = sums.select("_source", "_range", (F.sum("_sum").over(before) - F.col("_sum")).alias("_before"))
    inside = Window.partitionBy("_source", "_range").orderBy("_hash", "_size") \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_upto", F.sum("_size").over(inside)).join(sums, ["_source", "_range"]) \
               .withColumn("_start", F.col("_before") + F.col("_upto") - F.col("_size"))

    @F.pandas_udf("int")
    def shard_of(number: pd.Series, position: pd.Series) -> pd.Series:
        return pd.Series(tree.shard_of(number.to_numpy(), position.to_numpy() // block))

    draws = []
    for turn in range(math.ceil(cap)):
        position = F.col("_start") + turn * F.col("_total")
        taken = F.greatest(F.lit(0), F.least(F.col("_size"), F.floor("_target") - position)).cast("bigint")
        safe = F.least(position, F.greatest(F.floor("_target") - 1, F.lit(0))).cast("bigint")
        draws.append(F.struct(shard_of("_source", safe).alias("shard"),
                              F.xxhash64("_hash", F.lit(turn)).alias("position"), taken.alias("size")))
    return rows.withColumn("_all", F.array(*draws)).select(
        "row.*", F.col("_total").alias("source_size"), F.col("_target").alias("target"),
        F.aggregate("_all", F.lit(0).cast("bigint"), lambda n, d: n + d["size"]).alias("taken"),
        F.filter("_all", lambda d: d["size"] > 0).alias("draws"))


def mixed_texts(mixed: DataFrame, text: str, size: str) -> DataFrame:
    """The mixture itself: one row per draw, shard by shard, shuffled inside each shard.

    A document drawn in part keeps its first words, joined by single spaces.
    """
    rows = mixed.select("*", F.explode("draws").alias("_draw"))
    part = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), 1, F.col("_draw.size").cast("int")), " ")
    rows = rows.withColumn(text, F.when(F.col("_draw.size") < F.col(size), part).otherwise(F.col(text)))
    return rows.repartition(F.col("_draw.shard")).sortWithinPartitions("_draw.shard", "_draw.position") \
               .drop("_draw", "draws", "taken", "target", "source_size")
