"""Draw the documents that look most like a target collection, by importance resampling.

A document's words fall into buckets, and each bucket has a gain: how much more often the target uses it than the corpus.
The mean gain of a document's features is its weight.  Adding Gumbel noise to the weights and taking the highest sums
draws without replacement in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.radix import ranked
from tripcast.llm.texts import slices, with_found

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a blank.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


class Buckets(dict):
    """The bucket of each feature, computed once; emptied when it has grown too large."""

    def __init__(self, buckets: int, runs: int):
        super().__init__()
        self.buckets, self.runs = buckets, runs

    def __missing__(self, feature: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[feature] = found = zlib.crc32(feature) % self.buckets
        return found

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words and features of each text, and the buckets of all features in turn."""
        words = [t.translate(LETTERS).split() for t in texts]
        features = words
        if self.runs > 1:
            features = [[b" ".join(w[i:i + n]) for n in range(1, self.runs + 1) for i in range(len(w) - n + 1)] for w in words]
        count = lambda lists: np.fromiter(map(len, lists), dtype="int64", count=len(lists))
        sizes = count(features)
        return count(words), sizes, np.fromiter((self[f] for fs in features for f in fs), dtype="int64", count=sizes.sum())


def as_bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def feature_counts(docs: DataFrame, text: str, buckets: int, runs: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, found = Buckets(buckets, runs), np.zeros(buckets, dtype="int64")
        for batch in batches:
            for part in slices(batch, "text"):
                found += np.bincount(known.of(list(part["text"]))[2], minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(found), "n": found[found > 0]})

    rows = docs.select(as_bytes(F.col(text)).alias("text")).mapInPandas(count, "bucket int, n bigint")
    out = np.zeros(buckets, dtype="int64")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target uses each bucket, with one added to every count."""
    all_corpus, all_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((float(t) + 1) * (all_corpus + buckets) / ((float(s) + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype="int64")


def resample(docs: DataFrame, key: str, text: str, target: DataFrame, target_text: str, percent: int = 10,
             least_words: int = 20, seed: int = 2024, runs: int = 1, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` hundredths of the documents of ``least_words`` words or more, the likest to ``target`` first.

    One row per document: the key, ``n_features``, ``weight``, ``score`` (weight plus noise) and ``rank``, which is null
    unless the document was drawn.  Words are runs of letters, digits and anything beyond ASCII, with A-Z lower-cased; the
    features are all runs of 1 to ``runs`` words.  Equal scores are ordered by key, null keys last.  A null text has no
    words and weighs 0.  The noise depends on ``seed`` and the key alone, so a rerun draws the same documents.  Keys are
    whole numbers.  Other columns are ignored.
    """
    gain = gains(feature_counts(docs, text, buckets, runs), feature_counts(target, target_text, buckets, runs))

    def start() -> Callable[[list[bytes]], dict[str, pa.Array]]:
        known = Buckets(buckets, runs)

        def weigh(texts: list[bytes]) -> dict[str, pa.Array]:
            words, sizes, found = known.of(texts)
            upto = np.r_[0, np.cumsum(gain[found])]
            ends = np.cumsum(sizes)
            weight = (upto[ends] - upto[ends - sizes]) // np.maximum(sizes, 1)
            return {"n_words": pa.array(words), "n_features": pa.array(sizes), "weight": pa.array(weight)}

        return weigh

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    rows = with_found(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), F.col("text"), "found",
                      "n_words bigint, n_features bigint, weight bigint", start)
    rows = rows.select("key", "found.*", (F.col("found.weight") + noise).alias("score"))
    rows = ranked(rows.withColumn("short", (F.col("n_words") < least_words).cast("int")),
                  [("short", False), ("score", True), ("key", False)])
    eligible = rows.agg(F.count_if(F.col("short") == 0)).first()[0]
    drawn = F.when(F.col("rank") <= F.lit(percent * eligible // 100), F.col("rank"))
    return rows.select(F.col("key").alias(key), "n_features", "weight", "score", drawn.alias("rank"))
