"""Exact top-k search by inner product with a dual-tree walk over cover trees.

The top of the tree is laid over all rows: each joins the closest centre of a
bounded sample, and every cell gets its measured radius.  A query first searches
its own cell, which tells it the score to beat.  It then visits only those cells
whose radius leaves room for a better one.  Inside a cell, queries and data are
indexed by cover trees that are walked together: a node is skipped as soon as
its covering radius and that of the query group prove that no member can beat
the group's worst kth score.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.texts import staged

#: Points that a node keeps without dividing them further.
LEAF = 256
#: Neighbourhoods of fewer points than this stay in their parent; after as many of them the rest stays there too.
SPARSE = 8
#: Rows of a node that are scored at once.
AT_ONCE = 8192
#: Most cells at the top of the tree.  Their centres are sent to every task.
MOST_CELLS = 1024
LOWEST = -2 ** 63


@dataclass
class Node:
    """A ball around one of its points, with the rows that no child holds."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Children lie within half the radius of their parent; points far from all others stay with the parent."""
    rows = np.arange(len(points)) if rows is None else rows
    center = points[rows[0]]
    node = Node(center, float(np.linalg.norm(points[rows] - center, axis=1).max()), rows)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    own = []
    while len(rows) and len(own) < SPARSE:
        near = np.linalg.norm(points[rows] - points[rows[0]], axis=1) <= node.radius / 2
        if near.sum() < SPARSE:
            own.append(rows[near])
        else:
            node.children.append(cover_tree(points, rows[near]))
        rows = rows[~near]
    node.rows = np.concatenate([*own, rows])
    return node


def nodes(tree: Node) -> Iterator[Node]:
    todo = [tree]
    while todo:
        node = todo.pop()
        yield node
        todo.extend(node.children)


def k_best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of each query, best first; equal scores go to the earlier row."""
    by = np.lexsort((row, -score, query))
    first = np.flatnonzero(np.r_[True, np.diff(query[by]) != 0][:len(by)])
    rank = np.arange(len(by)) - np.repeat(first, np.diff(np.r_[first, len(by)]))
    return by[rank < k]


def search(asking: np.ndarray, offered: np.ndarray, tree: Node, least: np.ndarray, barred: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score): for each vector of ``asking`` the k best rows of ``offered`` that score ``least`` or more.

    ``tree`` covers ``offered``; ``barred`` names for each query the row that it must not be matched with, or -1.
    """
    reach = lambda x: float(np.abs(x).max(initial=0))
    # Sums of whole numbers are exact in doubles up to 2 ** 53.
    small = reach(asking) * reach(offered) * max(1, asking.shape[1]) < 2 ** 53
    exact = (lambda x: x.astype("float64")) if small else (lambda x: x)
    about, found = asking.astype("float64"), []

    def answer(group: np.ndarray) -> None:
        middle = about[group].mean(axis=0)
        spread, norm = float(np.linalg.norm(about[group] - middle, axis=1).max()), float(np.linalg.norm(middle))
        floor, vectors = least[group], exact(asking[group])
        query = row = score = np.zeros(0, dtype="int64")
        waiting, order = [(-math.inf, 0, tree)], 0
        while waiting:
            bound, _, node = heapq.heappop(waiting)
            if -bound < floor.min():
                break
            for part in np.split(node.rows, range(AT_ONCE, len(node.rows), AT_ONCE)):
                scores = vectors @ exact(offered[part]).T
                scores[part[None, :] == barred[group][:, None]] = LOWEST
                if len(part) >= k:
                    kth = np.partition(scores, len(part) - k, axis=1)[:, len(part) - k]
                    floor = np.maximum(floor, kth.astype("int64"))
                q, at = np.nonzero((scores >= floor[:, None]) & (scores > LOWEST))
                query, row = np.r_[query, q], np.r_[row, part[at]]
                score = np.r_[score, scores[q, at].astype("int64")]
                best = k_best(query, row, score, k)
                query, row, score = query[best], row[best], score[best]
                full = np.bincount(query, minlength=len(group)) == k
                last = np.flatnonzero(np.r_[np.diff(query) != 0, True][:len(query)])
                last = last[full[query[last]]]
                floor[query[last]] = np.maximum(floor[query[last]], score[last])
            for child in node.children:
                far = float(np.linalg.norm(child.center))
                slack = 1 + 1e-9 * (norm + spread) * (far + child.radius)
                order += 1
                heapq.heappush(waiting, (-(float(child.center @ middle) + child.radius * norm + spread * far
                                           + spread * child.radius + slack), order, child))
        found.append((group[query], row, score))

    for node in nodes(cover_tree(about)):
        for group in np.split(node.rows, range(LEAF, len(node.rows), LEAF)):
            if len(group):
                answer(group)
    return tuple(np.concatenate(x) for x in zip(*found))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), dtype="int64")
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def nearest(vectors: DataFrame, key: str, vector: str, is_query: str, k: int, block: int = 16384) -> DataFrame:
    """The k highest inner products of every query row with all other rows, ties to the smaller key.

    ``vector`` is an array of whole numbers, ``is_query`` a boolean column.  Returns ``query_id``, ``rank`` from 1, the
    partner's key and ``score``.  Rows without a key, with a null vector or a null component take no part; rows with
    equal keys are separate rows.  A shorter vector counts as filled up with zeros.  With fewer than k other rows all
    are returned; an empty table gives none.  Scores must fit 64 bits.

    A task holds ``block`` vectors; larger cells are divided.  How many cells a query visits depends on how well the
    vectors cluster: where all are about equally far from each other, no radius rules a cell out.
    """
    whole = F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()) & F.col(key).isNotNull()
    rows = vectors.where(whole).select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("v"),
                                       F.coalesce(F.col(is_query), F.lit(False)).alias("q"))
    total, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    sample = rows.orderBy(F.xxhash64("id", "v")).limit(max(1, min(MOST_CELLS, math.ceil(total / block)))).select("v").toPandas()
    centers = matrix(sample["v"], width).astype("float64") if len(sample) else np.zeros((1, width))

    def join_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = matrix(batch["v"], width).astype("float64")
            cell = ((centers ** 2).sum(axis=1) - 2 * points @ centers.T).argmin(axis=1)
            yield batch.assign(cell=cell.astype("int32"), away=np.linalg.norm(points - centers[cell], axis=1))

    placed = rows.mapInPandas(join_cells, "id bigint, v array<bigint>, q boolean, cell int, away double")
    placed = staged(placed.withColumn("row", F.monotonically_increasing_id()), "vectors")
    cells = placed.groupBy("cell").agg(F.max("away").alias("radius"), F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    ball = cells.orderBy("cell").toPandas()
    placed = placed.join(F.broadcast(cells), "cell").select(
        "cell", F.pmod(F.xxhash64("row"), "parts").cast("int").alias("part"), "id", "row", "v", "q")

    def search_own(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["id", "row"], ignore_index=True)
        asks, points = np.flatnonzero(part["q"]), matrix(part["v"], width)
        asked = part.loc[asks, ["cell", "part", "id", "row", "v"]].reset_index(drop=True)
        lists = {c: [np.zeros(0, dtype="int64")] * len(asks) for c in ("ids", "rows", "scores")}
        if len(asks):
            query, row, score = search(points[asks], points, cover_tree(points.astype("float64")),
                                       np.full(len(asks), LOWEST), asks, k)
            by = np.argsort(query, kind="stable")
            edges = np.searchsorted(query[by], np.arange(1, len(asks)))
            for name, values in (("ids", part["id"].to_numpy()[row]), ("rows", part["row"].to_numpy()[row]), ("scores", score)):
                lists[name] = np.split(values[by], edges)
        return asked.assign(**{name: pd.Series(x, dtype=object) for name, x in lists.items()})

    lists = "ids array<bigint>, rows array<bigint>, scores array<bigint>"
    own = staged(placed.groupBy("cell", "part").applyInPandas(
        search_own, f"cell int, part int, id bigint, row bigint, v array<bigint>, {lists}"), "own_cells")
    least = F.when(F.size("scores") == k, F.array_min("scores")).otherwise(F.lit(LOWEST))

    def choose_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        middle, radius = centers[ball["cell"]], ball["radius"].to_numpy()
        far = np.linalg.norm(middle, axis=1)
        for batch in batches:
            points = matrix(batch["v"], width).astype("float64")
            norm = np.linalg.norm(points, axis=1)[:, None]
            bound = points @ middle.T + norm * radius + 1 + 1e-9 * norm * (far + radius)
            hit = bound >= batch["least"].to_numpy()[:, None]
            yield batch.assign(cells=[ball["cell"].to_numpy()[h] for h in hit], parts=[ball["parts"].to_numpy()[h] for h in hit])

    asked = own.select("cell", "part", "id", "row", "v", least.alias("least")).mapInPandas(
        choose_cells, "cell int, part int, id bigint, row bigint, v array<bigint>, least bigint, cells array<int>, parts array<int>")
    asked = asked.select("id", "row", "v", "least", F.struct("cell", "part").alias("own"), F.inline(F.arrays_zip("cells", "parts")))
    asked = asked.select(F.col("cells").alias("cell"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                         "id", "row", "v", "least", "own").where(F.struct("cell", "part") != F.col("own")).drop("own")
    offered = placed.select("cell", "part", "id", "row", "v", F.lit(LOWEST).alias("least"))
    both = offered.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))

    def search_others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The data of a part come first and are kept; its queries pass by in batches of any number."""
        held, tree = [], None
        for batch in batches:
            held.append(batch[~batch["asks"]])
            asking = batch[batch["asks"]]
            if asking.empty:
                continue
            if tree is None:
                data = pd.concat(held).sort_values(["id", "row"])
                points, ids, numbers = matrix(data["v"], width), data["id"].to_numpy(), data["row"].to_numpy()
                tree = cover_tree(points.astype("float64")) if len(data) else None
            if tree is None:
                return
            query, row, score = search(matrix(asking["v"], width), points, tree, asking["least"].to_numpy().astype("int64"),
                                       np.full(len(asking), -1), k)
            yield pd.DataFrame({"query": asking["row"].to_numpy()[query], "query_id": asking["id"].to_numpy()[query],
                                "id": ids[row], "row": numbers[row], "score": score})

    others = both.repartition("cell", "part").sortWithinPartitions("cell", "part", "asks").groupBy("cell", "part").applyInPandas(
        search_others, "query bigint, query_id bigint, id bigint, row bigint, score bigint")
    first = own.select(F.col("row").alias("query"), F.col("id").alias("query_id"), F.inline(F.arrays_zip("ids", "rows", "scores")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return first.toDF(*others.columns).unionAll(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
                .select("query_id", "rank", F.col("id").alias(key), "score")
