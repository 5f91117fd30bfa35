"""Classifier laws: probability tables, beating the class prior, reproducible reloads."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from tripcast.functions.classes import TRIP_CLASSES
from tripcast.operators import samme


def _check_probabilities(df):
    rows = df.select("probabilities").collect()
    for r in rows:
        p = r["probabilities"]
        assert len(p) == 38
        assert min(p) >= 0 and max(p) <= 1
        assert abs(sum(p) - 1) < 1e-9


def test_adaboost_follows_the_plain_algorithm(spark):
    """Visits made up for this test: three classes that two inputs tell apart, with some noise."""
    draw = np.random.default_rng(5)
    x = draw.integers(0, 6, (400, 3)).astype(float)
    y = np.where(x[:, 0] > 2, 0, np.where(x[:, 1] > 3, 1, 2))
    y = np.where(draw.random(400) < 0.15, draw.integers(0, 3, 400), y)
    rows = spark.createDataFrame([(i, TRIP_CLASSES[c], c, v) for i, (c, v) in enumerate(zip(y.tolist(), x.tolist()))],
                                 "visit_number long, trip_type int, label int, x array<double>")
    rows = rows.withColumn("features", array_to_vector("x"))
    rounds = 12  # more than a store of the weights covers
    got = {r["visit_number"]: r["probabilities"] for r in samme.adaboost(rows, rows, rounds).collect()}

    def stump(at, w):
        """The split of lowest Gini impurity among the visits ``at``."""
        def purity(part):
            mass = np.bincount(y[part], w[part], 3)
            return (mass ** 2).sum() / mass.sum() if mass.sum() else 0.0
        return max(((purity(at & (x[:, f] <= c)) + purity(at & (x[:, f] > c)), -f, -c) for f in range(3) for c in range(5)))

    w, votes = np.full(400, 1 / 400), np.zeros((400, 3))
    for _ in range(rounds):
        _, f, c = stump(np.ones(400, bool), w)
        told = np.zeros(400, int)
        for half in (x[:, -f] <= -c, x[:, -f] > -c):
            _, g, d = stump(half, w)
            for leaf in (half & (x[:, -g] <= -d), half & (x[:, -g] > -d)):
                told[leaf] = np.bincount(y[leaf], w[leaf], 3).argmax()
        error = w[told != y].sum() / w.sum()
        alpha = math.log((1 - error) / error) + math.log(2)
        votes[np.arange(400), told] += alpha
        w = w * np.exp(alpha * (told != y))
        w /= w.sum()
    want = np.exp(votes / 2) / np.exp(votes / 2).sum(axis=1, keepdims=True)
    assert np.allclose([got[i][:3] for i in range(400)], want, atol=1e-9)
    assert all(sum(p[3:]) == 0 for p in got.values())
