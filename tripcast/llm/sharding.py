"""Shards on a consistent-hash ring with virtual nodes and bounded loads.

Every row falls on a cell of the ring and belongs to the next virtual node
clockwise.  A full shard takes no more rows: what overflows continues
clockwise to the next shard with room.  Only the number of rows in each cell
is needed to settle who overflows, so the walk round the ring works on a
table of fixed size and the rows themselves are ranked cell by cell.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16


def ring_owners(shards: int, virtual_nodes: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the virtual nodes in clockwise order, and the shard of each.

    The nodes of a shard depend on its number alone, so a new shard adds nodes and moves none.
    """
    cells = np.concatenate([np.random.default_rng([seed, s]).integers(0, CELLS, virtual_nodes) for s in range(shards)])
    owners = np.repeat(np.arange(shards), virtual_nodes)
    order = np.lexsort((owners, cells))
    return cells[order], owners[order]


def capacities(rows: int, shards: int, slack: float) -> np.ndarray:
    """Most rows of each shard; without slack the room equals the rows, so counts differ by one at most."""
    if slack > 0:
        return np.full(shards, math.ceil(rows / shards * (1 + slack)), dtype="int64")
    return rows // shards + (np.arange(shards) < rows % shards)


def walk(counts: np.ndarray, shards: int, virtual_nodes: int, slack: float, seed: int = 0) -> pd.DataFrame:
    """Settle the loads: for each cell the ranges of ranks that go to a shard, with their first slot there."""
    at, owner = ring_owners(shards, virtual_nodes, seed)
    room = capacities(int(counts.sum()), shards, slack).copy()
    used = np.zeros(shards, dtype="int64")
    following = np.arange(1, len(at) + 1) % len(at)

    def with_room(node: int) -> int:
        passed = []
        while not room[owner[node]]:
            passed.append(node)
            node = following[node]
        following[passed] = node
        return node

    first = np.searchsorted(at, np.arange(len(counts))) % len(at)
    found = []
    for cell in np.flatnonzero(counts):
        done, left, node = 0, int(counts[cell]), first[cell]
        while left:
            node = with_room(node)
            shard = owner[node]
            n = min(left, int(room[shard]))
            found.append((cell, done, done + n, shard, used[shard]))
            room[shard] -= n
            used[shard] += n
            done, left = done + n, left - n
    return pd.DataFrame(found, columns=["cell", "from_rank", "to_rank", "shard", "first_slot"], dtype="int64")


def assign_shards(rows: DataFrame, keys: list[str], shards: int, virtual_nodes: int = 128,
                  slack: float = 0.0, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to every row.

    ``keys`` place a row on the ring; rows with equal keys share a cell and
    are told apart by rank only, so name enough columns to spread repeated or
    null keys.  Any column may be null.  Existing columns named shard or slot
    are replaced.  An empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    place = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    placed = rows.select(F.struct(*kept).alias("row"), place.alias("place")) \
                 .withColumn("cell", F.pmod("place", F.lit(CELLS)))
    counts = np.zeros(CELLS, dtype="int64")
    for cell, n in placed.groupBy("cell").count().collect():
        counts[cell] = n
    ranges = walk(counts, shards, virtual_nodes, slack, seed)
    table = rows.sparkSession.createDataFrame(
        ranges, "cell bigint, from_rank bigint, to_rank bigint, shard bigint, first_slot bigint")
    order = Window.partitionBy("cell").orderBy("place", *[F.col(f"row.{k}") for k in keys])
    ranked = placed.withColumn("rank", F.row_number().over(order) - 1)
    # The table has one row per cell plus one per overflow, whatever the number of rows.
    return (ranked.join(F.broadcast(table), "cell")
            .where((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
            .select("row.*", F.col("shard").cast("int").alias("shard"),
                    (F.col("first_slot") + F.col("rank") - F.col("from_rank")).alias("slot")))
