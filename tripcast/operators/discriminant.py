"""Gaussian discriminant classifiers from aggregated moments.

One Spark aggregate yields, per class, the row count, the feature sums and
the cross-product sums.  Those d x d summaries (d is small) are factored on
the driver with NumPy, and the resulting coefficients come back as literal
column expressions (3 features) or as a NumPy matrix applied per Arrow batch
(wider blocks).  The data itself never leaves the executors.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.classes import TRIP_CLASSES

# Task-side helpers travel with the tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOTALS = ["purchase", "refund", "lines"]


def moments(df: DataFrame, cols: list[str], label: str = "trip_type") -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Per class: (n, sum vector, cross-product matrix) for a few numeric columns."""
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"q{i}_{j}")
             for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    out = {}
    for r in df.groupBy(label).agg(*aggs).collect():
        s = np.array([r[f"s{i}"] for i in range(d)], dtype=float)
        q = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                q[i, j] = q[j, i] = r[f"q{i}_{j}"]
        out[int(r[label])] = (int(r["n"]), s, q)
    return out


def _score_output(score: DataFrame, scores: dict[int, F.Column]) -> DataFrame:
    """Materialize each class score once, then derive prediction and probabilities from the columns."""
    present = [c for c in TRIP_CLASSES if c in scores]
    staged = score.select("visit_number", "trip_type", *[scores[c].alias(f"_d{c}") for c in present])
    refs = {c: F.col(f"_d{c}") for c in present}
    return staged.select("visit_number", "trip_type", _argmax_class(refs).alias("prediction"),
                         _softmax_columns(refs).alias("probabilities"))


def _softmax_columns(scores: dict[int, F.Column]) -> F.Column:
    """38-long probability array: softmax over the given classes, 0 elsewhere."""
    present = [c for c in TRIP_CLASSES if c in scores]
    top = F.greatest(*[scores[c] for c in present]) if len(present) > 1 else scores[present[0]]
    ex = {c: F.exp(scores[c] - top) for c in present}
    total = ex[present[0]]
    for c in present[1:]:
        total = total + ex[c]
    return F.array(*[(ex[c] / total) if c in ex else F.lit(0.0) for c in TRIP_CLASSES])


def _argmax_class(scores: dict[int, F.Column]) -> F.Column:
    present = [c for c in TRIP_CLASSES if c in scores]
    top = F.greatest(*[scores[c] for c in present]) if len(present) > 1 else scores[present[0]]
    return F.coalesce(*[F.when(scores[c] == top, F.lit(c)) for c in present])


def _linear(coef: np.ndarray, cols: list[str], const: float) -> F.Column:
    expr = F.lit(float(const))
    for w, c in zip(coef, cols):
        expr = expr + F.lit(float(w)) * F.col(c).cast("double")
    return expr


def linear_discriminant(train: DataFrame, score: DataFrame, cols: list[str] = TOTALS) -> DataFrame:
    """Pooled-covariance Gaussian classifier (divisor n - K, pseudo-inverse when singular)."""
    mom = moments(train, cols)
    n = sum(v[0] for v in mom.values())
    k = len(mom)
    within = np.zeros((len(cols), len(cols)))
    means = {}
    for c, (nc, s, q) in mom.items():
        mu = s / nc
        means[c] = mu
        within += q - nc * np.outer(mu, mu)
    cov = within / max(n - k, 1)
    inv = np.linalg.pinv(cov)
    scores = {}
    for c, mu in means.items():
        a = inv @ mu
        b = -0.5 * mu @ inv @ mu + math.log(mom[c][0] / n)
        scores[c] = _linear(a, cols, b)
    return _score_output(score, scores)


def _pinv_logdet(m: np.ndarray) -> tuple[np.ndarray, float]:
    vals, vecs = np.linalg.eigh(m)
    tol = max(m.shape) * np.finfo(float).eps * (np.abs(vals).max() if vals.size else 0.0)
    keep = np.abs(vals) > tol
    inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    logdet = float(np.sum(np.log(np.abs(vals[keep])))) if keep.any() else 0.0
    return inv, logdet


def quadratic_discriminant(train: DataFrame, score: DataFrame, cols: list[str] = TOTALS,
                           reg: float = 0.0) -> DataFrame:
    """One covariance per class (divisor n_c - 1), regularized toward the identity by ``reg``."""
    mom = {c: v for c, v in moments(train, cols).items() if v[0] > 1}
    n = sum(v[0] for v in mom.values())
    d = len(cols)
    scores = {}
    for c, (nc, s, q) in mom.items():
        mu = s / nc
        cov = (q - nc * np.outer(mu, mu)) / (nc - 1)
        cov = (1 - reg) * cov + reg * np.eye(d)
        inv, logdet = _pinv_logdet(cov)
        diff = [F.col(col).cast("double") - F.lit(float(mu[i])) for i, col in enumerate(cols)]
        quad = F.lit(0.0)
        for i in range(d):
            for j in range(d):
                if inv[i, j] != 0:
                    quad = quad + F.lit(float(inv[i, j])) * diff[i] * diff[j]
        scores[c] = F.lit(math.log(nc / n) - 0.5 * logdet) - 0.5 * quad
    return _score_output(score, scores)


def vector_moments(df: DataFrame, dim: int, features: str = "features",
                   label: str = "trip_type") -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Per-class count, sum and Gram matrix of a vector column.

    Each task reduces its Arrow batches with NumPy; Spark then sums the
    per-task summaries per class.  Only d x d numbers per class reach the driver.
    """
    arr = df.select(F.col(label).cast("int").alias("c"), vector_to_array(F.col(features)).alias("x"))

    def partial(batches):
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            for c, idx in pdf.groupby("c").indices.items():
                xs = x[idx]
                n0, s0, g0 = acc.get(c, (0, np.zeros(dim), np.zeros((dim, dim))))
                acc[c] = (n0 + len(idx), s0 + xs.sum(axis=0), g0 + xs.T @ xs)
        yield pd.DataFrame({"c": list(acc.keys()), "n": [v[0] for v in acc.values()],
                            "s": [v[1].tolist() for v in acc.values()],
                            "g": [v[2].ravel().tolist() for v in acc.values()]})

    parts = arr.mapInPandas(partial, "c int, n long, s array<double>, g array<double>")

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"c": [int(pdf["c"].iloc[0])], "n": [int(pdf["n"].sum())],
                             "s": [np.sum(np.stack(pdf["s"].to_numpy()), axis=0).tolist()],
                             "g": [np.sum(np.stack(pdf["g"].to_numpy()), axis=0).tolist()]})

    rows = parts.groupBy("c").applyInPandas(total, "c int, n long, s array<double>, g array<double>").collect()
    return {r["c"]: (r["n"], np.array(r["s"]), np.array(r["g"]).reshape(dim, dim)) for r in rows}


def one_vs_rest_lda(train: DataFrame, score: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """One binary pooled-covariance discriminant per training class; long (visit, class, score).

    The rest-of-data moments are the totals minus the class's own, so all
    binary models come from one aggregate.
    """
    mom = vector_moments(train, dim, features)
    n = sum(v[0] for v in mom.values())
    s_all = sum(v[1] for v in mom.values())
    g_all = sum(v[2] for v in mom.values())
    classes, weights, consts = [], [], []
    for c in sorted(mom):
        nc, sc, gc = mom[c]
        nr = n - nc
        if nr == 0:
            continue
        sr, gr = s_all - sc, g_all - gc
        mc, mr = sc / nc, sr / nr
        within = (gc - nc * np.outer(mc, mc)) + (gr - nr * np.outer(mr, mr))
        inv = np.linalg.pinv(within / max(n - 2, 1))
        w = inv @ (mc - mr)
        b = -0.5 * (mc + mr) @ w + math.log(nc / nr)
        classes.append(c)
        weights.append(w)
        consts.append(b)
    wmat = np.array(weights) if weights else np.zeros((0, dim))
    cvec = np.array(consts)

    def apply(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            sc = x @ wmat.T + cvec
            yield pd.DataFrame({
                "visit_number": np.repeat(pdf["visit_number"].to_numpy(), len(classes)),
                "trip_type": np.repeat(pdf["trip_type"].to_numpy(), len(classes)),
                "trip_class": np.tile(np.array(classes, dtype=np.int32), len(pdf)),
                "score": sc.ravel()})

    arr = score.select("visit_number", "trip_type", vector_to_array(F.col(features)).alias("x"))
    return arr.mapInPandas(apply, "visit_number long, trip_type int, trip_class int, score double")
