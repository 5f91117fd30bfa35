"""Multiclass AdaBoost (SAMME, Zhu et al. 2009) of shallow trees, trained as Spark jobs.

Visits are kept in blocks of NumPy arrays: label, weight, and the inputs above their lowest bin, which are few.  Each level
of a tree takes one pass, in which tasks sum the visits' weights per node, class and bin; Spark adds up the sums of the
tasks, and the driver picks the splits.  The sums at the leaves also tell the tree's error, so no pass measures it.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions.classes import TRIP_CLASSES
from tripcast.operators.boosting import summed

# Task-side helpers travel with the tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

K = len(TRIP_CLASSES)
#: Rounds after which the visits are stored with their new weights; until then each pass works them out.
REFRESH = 10
#: Visits of one partition while training.
VISITS_PER_PART = 250_000
BLOCK = "label binary, weight binary, visit binary, cell binary"


@dataclass
class Tree:
    """A complete binary tree in level order.  A node with input -1 does not split and sends all visits left."""
    inputs: np.ndarray
    bins: np.ndarray
    classes: np.ndarray
    alpha: float = 0.0


def bin_bounds(data: DataFrame, most: int = 64) -> list[np.ndarray]:
    """Upper bounds of all bins but the last, for each input of ``x``.

    Up to ``most`` different values have a bin each; more are divided into as many bins of about equally many visits.
    """
    def count(batches):
        for batch in batches:
            for f, column in enumerate(np.stack(batch["x"].to_numpy()).T if len(batch) else ()):
                value, n = np.unique(column, return_counts=True)
                yield pd.DataFrame({"f": f, "v": value, "n": n})

    values = data.select("x").mapInPandas(count, "f int, v double, n bigint").groupBy("f", "v").agg(F.sum("n").alias("n"))
    shares = F.array(*[F.lit(i / most) for i in range(1, most)])
    few = F.count("v") <= most
    rows = values.groupBy("f").agg(few.alias("few"), F.when(few, F.sort_array(F.array_agg("v")))
                                   .otherwise(F.percentile("v", shares, F.col("n"))).alias("v")).orderBy("f").collect()
    return [(np.array(r["v"][1:]) + np.array(r["v"][:-1])) / 2 if r["few"] else np.unique(r["v"]) for r in rows]


def nodes_of(visit: np.ndarray, cell: np.ndarray, count: int, tree: Tree, levels: int, first: np.ndarray) -> np.ndarray:
    """The node that each of ``count`` visits reaches after some levels; ``first`` has the lowest bin of every input."""
    node = np.zeros(count, dtype="int64")
    for level in range(levels):
        right = np.zeros(count, dtype="int64")
        for i in range(2 ** level - 1, 2 ** (level + 1) - 1):
            f = tree.inputs[i]
            if f >= 0:
                above = visit[(cell > first[f] + tree.bins[i]) & (cell < first[f + 1])]
                right[above[node[above] == i]] = 1
        node = 2 * node + 1 + right
    return node


def best_splits(sums: np.ndarray, total: np.ndarray, first: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """Input, bin and class weights on either side of the split that lowers each node's Gini impurity most.

    ``sums`` are the weights per node, class and bin, without the lowest bins; ``total`` those per node and class.
    """
    out = [(-1, 0, t, np.zeros(K)) for t in total]
    weight = total.sum(axis=1)
    filled = np.maximum(weight, 1e-300)
    best = (total ** 2).sum(axis=1) / filled + 1e-12 * weight
    for f in range(len(first) - 1):
        part = sums[:, :, first[f]:first[f + 1]].copy()
        part[:, :, 0] = np.maximum(total - part.sum(axis=2), 0)
        left = part.cumsum(axis=2)[:, :, :-1]
        right = np.maximum(total[:, :, None] - left, 0)
        if not left.shape[2]:
            continue
        purity = sum((side ** 2).sum(axis=1) / np.maximum(side.sum(axis=1), 1e-300) for side in (left, right))
        for node, at in enumerate(purity.argmax(axis=1)):
            if purity[node, at] > best[node]:
                best[node] = purity[node, at]
                out[node] = f, int(at), left[node, :, at], right[node, :, at]
    return out


def fit(train: DataFrame, rounds: int, rate: float, depth: int) -> tuple[list[Tree], list[np.ndarray], list[int]]:
    """The trees, the bounds of the bins and the classes seen, from columns ``label`` and ``x`` (array<double>).

    A tree's weight alpha is rate * (ln((1 - e) / e) + ln(classes - 1)), e being its weighted error; weights of visits that
    it gets wrong grow by exp(alpha).
    """
    data = train.where(F.col("label").isNotNull()).select(F.col("label").cast("int").alias("label"), "x").persist()
    sizes = {r["label"]: r["count"] for r in data.groupBy("label").count().collect()}
    bounds = bin_bounds(data)
    first = np.cumsum([0, *[len(b) + 1 for b in bounds]])
    width, visits = int(first[-1]), sum(sizes.values())
    parts = max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(visits / VISITS_PER_PART))

    def prepare(batches):
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                bins = np.stack([np.searchsorted(b, x[:, f]) for f, b in enumerate(bounds)], axis=1)
                visit, f = np.nonzero(bins)
                columns = {"label": batch["label"].to_numpy("int64"), "weight": np.full(len(batch), -math.log(visits)),
                           "visit": visit.astype("int32"), "cell": (first[f] + bins[visit, f]).astype("int32")}
                yield pd.DataFrame({name: [values.tobytes()] for name, values in columns.items()})

    def blocks(batches, trees):
        """Label, logarithm of the weight after ``trees``, and inputs of each block's visits."""
        for batch in batches:
            for row in batch.itertuples(index=False):
                label, weight = np.frombuffer(row.label, "int64"), np.frombuffer(row.weight)
                visit, cell = np.frombuffer(row.visit, "int32"), np.frombuffer(row.cell, "int32")
                for tree, scale in trees:
                    leaf = nodes_of(visit, cell, len(label), tree, depth, first) - (2 ** depth - 1)
                    weight = weight + tree.alpha * (tree.classes[leaf] != label) - scale
                yield row, label, weight, visit, cell

    def weights(state, trees, tree, level):
        """Sums of the visits' weights per node of a level and class, and per node, class and bin."""
        nodes = 2 ** level

        def add(batches):
            sums = np.zeros((nodes * K, 1 + width))
            for _, label, weight, visit, cell in blocks(batches, trees):
                weight = np.exp(weight)
                group = (nodes_of(visit, cell, len(label), tree, level, first) - (nodes - 1)) * K + label
                sums[:, 0] += np.bincount(group, weight, nodes * K)
                sums[:, 1:] += np.bincount(group[visit] * width + cell, weight[visit], nodes * K * width).reshape(-1, width)
            held = np.flatnonzero(sums[:, 0])
            yield pd.DataFrame({"t": held.astype("int32"), "v": [sums[t].tobytes() for t in held]})

        out = np.zeros((nodes * K, 1 + width))
        for t, v in summed(state.mapInPandas(add, "t int, v binary"), min(parts, K)).items():
            out[t] = v
        return out[:, 1:].reshape(nodes, K, width), out[:, 0].reshape(nodes, K)

    def refreshed(state, trees):
        def store(batches):
            for row, _, weight, _, _ in blocks(batches, trees):
                yield pd.DataFrame([row._replace(weight=weight.tobytes())])

        return state.mapInPandas(store, BLOCK).persist()

    state = data.repartition(parts).mapInPandas(prepare, BLOCK).persist()
    trees, recent, outdated = [], [], data
    for _ in range(rounds if visits else 0):
        tree = Tree(np.full(2 ** depth - 1, -1), np.zeros(2 ** depth - 1, dtype="int64"), np.zeros(2 ** depth, dtype="int64"))
        for level in range(depth):
            splits = best_splits(*weights(state, recent, tree, level), first)
            at = slice(2 ** level - 1, 2 ** (level + 1) - 1)
            tree.inputs[at], tree.bins[at] = [s[0] for s in splits], [s[1] for s in splits]
            if outdated is not None:
                outdated.unpersist()
                outdated = None
        leaves = np.array([side for s in splits for side in s[2:]])
        tree.classes, total = leaves.argmax(axis=1), leaves.sum()
        error = 1 - leaves.max(axis=1).sum() / total
        if error <= 1e-12:
            tree.alpha = 1.0
            trees.append(tree)
            break
        tree.alpha = rate * (math.log((1 - error) / error) + math.log(max(len(sizes), 2) - 1))
        if tree.alpha <= 0:
            break
        trees.append(tree)
        recent.append((tree, math.log(total)))
        if len(recent) == REFRESH:
            outdated, state, recent = state, refreshed(state, recent), []
    for kept in (state, outdated):
        if kept is not None:
            kept.unpersist()
    return trees, bounds, sorted(sizes)


def votes(score: DataFrame, trees: list[Tree], bounds: list[np.ndarray], depth: int) -> DataFrame:
    """Replace ``x`` by ``votes``: for each class the summed weights of the trees that choose it."""
    kept = [c for c in score.columns if c != "x"]

    def vote(batches):
        for batch in batches:
            if len(batch):
                x, rows = np.stack(batch["x"].to_numpy()), np.arange(len(batch))
                out = np.zeros((len(batch), K))
                for tree in trees:
                    node = np.zeros(len(batch), dtype="int64")
                    for _ in range(depth):
                        right = np.zeros(len(batch), dtype="int64")
                        for i in np.unique(node):
                            f = tree.inputs[i]
                            if f >= 0:
                                right[node == i] = x[node == i, f] > bounds[f][tree.bins[i]]
                        node = 2 * node + 1 + right
                    out[rows, tree.classes[node - (2 ** depth - 1)]] += tree.alpha
                yield batch[kept].assign(votes=list(out))

    return score.mapInPandas(vote, score.select(*kept).schema.add("votes", T.ArrayType(T.DoubleType())))


def adaboost(train: DataFrame, score: DataFrame, rounds: int = 100, rate: float = 1.0, depth: int = 2) -> DataFrame:
    """Fit on ``train`` and add ``probabilities`` to ``score``: the softmax of the votes divided by classes - 1.

    Both have their inputs in the vector ``features``; classes that ``train`` lacks get 0.
    """
    inputs = vector_to_array("features").alias("x")
    trees, bounds, seen = fit(train.select("label", inputs), rounds, rate, depth)
    voted = votes(score.select("visit_number", "trip_type", inputs), trees, bounds, depth)
    scaled = F.transform("votes", lambda v: v / F.lit(float(max(len(seen), 2) - 1)))
    mask = F.array(*[F.lit(i in seen) for i in range(K)])
    ex = F.zip_with(scaled, mask, lambda v, m: F.when(m, F.exp(v - F.array_max(scaled))).otherwise(F.lit(0.0)))
    total = F.aggregate("ex", F.lit(0.0), lambda a, b: a + b)
    return voted.select("visit_number", "trip_type", ex.alias("ex")) \
                .select("visit_number", "trip_type", F.transform("ex", lambda v: v / total).alias("probabilities"))
