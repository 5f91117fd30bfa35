"""Group near-duplicate documents with b-bit MinHash.

A document is the set of its word shingles.  Bands of minima bring likely
partners into the same bucket; two low bits of every minimum, packed into a
few numbers, then estimate the similarity of a pair, corrected for the bits
that agree by chance; and pairs that pass are confirmed on the full sets.

Equal sets are merged first, so copies cost nothing.  A bucket never lists all
its pairs: each member meets two hubs at most, linked documents are merged, and only
members of a bucket that are still in different groups are compared with each
other, by longer signatures that leave few pairs to confirm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tripcast.llm.texts import staged, word_hashes

BANDS, ROWS = 24, 5
MINIMA = 128
#: Minima behind the longer signatures, whose estimates err by a third as much.
MANY_MINIMA = 1024
_rng = np.random.default_rng(20)
FACTORS = _rng.integers(1, 1 << 32, MANY_MINIMA, dtype="uint32") | np.uint32(1)
OFFSETS = _rng.integers(0, 1 << 32, MANY_MINIMA, dtype="uint32")


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of n words, or of the whole sequence if it is shorter."""
    if not len(words):
        return np.zeros(0, dtype="uint64")
    words, n = words.astype("int64").view("uint64"), min(n, len(words))
    out = np.full(len(words) - n + 1, n, dtype="uint64")
    for i in range(n):
        out = (out ^ words[i:len(words) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def minima(grams: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of a set under each of ``count`` hash functions."""
    low = np.full(count, np.iinfo("uint32").max, dtype="uint32")
    keys = (grams ^ (grams >> np.uint64(32))).astype("uint32")
    for i in range(0, len(keys), 4096):
        low = np.minimum(low, (keys[i:i + 4096, None] * FACTORS[:count] + OFFSETS[:count]).min(axis=0))
    return low


def two_bits(low: np.ndarray) -> np.ndarray:
    """Two low bits of every minimum, side by side in 64-bit numbers."""
    low = low ^ (low >> np.uint32(16))  # the lowest bits of a product say little of its factors
    low ^= low >> np.uint32(8)
    return np.packbits(np.stack([low & 1, low >> np.uint32(1) & 1], axis=1)).view("int64")


def signature(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of the minima of a set."""
    low = minima(grams, MINIMA)
    bands = low[:BANDS * ROWS].reshape(BANDS, ROWS).astype("uint64")
    key = np.arange(1, BANDS + 1, dtype="uint64")
    for i in range(ROWS):
        key = (key ^ bands[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view("int64"), two_bits(low)


def sketched(docs: DataFrame, text: str, n: int) -> DataFrame:
    """Add ``size`` and ``set`` (a 64-bit digest) of the shingle set, with its band keys and packed bits."""

    @F.pandas_udf("size bigint, set bigint, bands array<bigint>, bits array<bigint>")
    def sketch(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for words in batch:
            grams = shingles(words, n)
            rows.append((len(grams), np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).astype("int64"), *signature(grams)))
        return pd.DataFrame(rows, columns=["size", "set", "bands", "bits"])

    return docs.withColumn("_s", sketch(word_hashes(F.col(text)))).select(*docs.columns, "_s.*")


def estimate(a: str, b: str, count: int = MINIMA) -> Column:
    """Similarity from the slots whose two bits agree, less the quarter that agrees by chance."""
    differ = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda n, x: n + F.bit_count(
        x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(0x5555555555555555)))
    return ((1 - differ / count) - 0.25) / 0.75


def alike(percent: int, count: int = MINIMA) -> Column:
    """Whether sets a and b may be similar enough, by their bits and sizes.

    The least estimate lies five standard errors below the threshold.
    """
    share = percent / 100
    least = share - 5 * math.sqrt((0.25 + 0.75 * share) * (0.75 - 0.75 * share) / count) / 0.75
    return (F.least("size_a", "size_b") * 100 >= percent * F.greatest("size_a", "size_b")) & (
        estimate("bits_a", "bits_b", count) >= least)


def connected(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(set, group): every node with the smallest node that it can reach; groups start from ``nodes.group``.

    Groups take the smallest group of their neighbours and then that group's own, so chains shorten by half each time.
    """
    while True:
        own = nodes.select(F.col("set").alias("a"), F.col("group").alias("ga"))
        other = nodes.select(F.col("set").alias("b"), F.col("group").alias("gb"))
        across = edges.join(own, "a").join(other, "b").where("ga <> gb")
        moves = across.select(F.greatest("ga", "gb").alias("from"), F.least("ga", "gb").alias("to")) \
                      .groupBy("from").agg(F.min("to").alias("to"))
        moves = staged(moves, "moves")
        if moves.isEmpty():
            return nodes
        while True:
            onward = moves.select(F.col("from").alias("to"), F.col("to").alias("next"))
            hopped = staged(moves.join(onward, "to", "left").select("from", F.coalesce("next", "to").alias("to"),
                                                                    F.col("next").isNotNull().alias("hop")), "moves")
            moves = hopped.drop("hop")
            if hopped.where("hop").isEmpty():
                break
        nodes = staged(nodes.join(moves, nodes["group"] == moves["from"], "left")
                       .select("set", F.coalesce("to", "group").alias("group")), "groups")


def near_duplicates(docs: DataFrame, key: str, text: str, percent: int = 80, words: int = 5) -> DataFrame:
    """Link documents whose shingle sets share at least ``percent`` hundredths of their union.

    One row per document: the key, ``n_shingles``, ``component_id`` (the smallest key reachable over links) and
    ``kept`` (whether it is that one).  A null, empty or blank text has no shingles and is linked with nothing, not even
    with its like.  A null key never becomes a component's id unless all are null, and is never kept.  Repeated rows are
    copies of one another.  Pairs at the threshold are missed with a chance below one in a hundred thousand.
    """
    rows = staged(sketched(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", words).drop("text"), "sketches")
    filled = rows.where("size > 0")
    sets = staged(filled.groupBy("set").agg(F.min("key").alias("key"), F.first("size").alias("size"),
                                            F.first("bands").alias("bands"), F.first("bits").alias("bits")), "sets")
    members = staged(sets.select("set", "size", "bits", F.explode("bands").alias("bucket")), "buckets")
    ends = members.groupBy("bucket").agg(*[f(F.struct("set", "size", "bits")).alias(n) for f, n in ((F.min, "low"), (F.max, "high"))])

    # Of the hubs in its buckets, a set meets the likeliest one and the smallest likely one.
    hubs = members.join(ends.where("low.set <> high.set"), "bucket") \
                  .select(*[F.col(c).alias(n) for c, n in (("set", "a"), ("size", "size_a"), ("bits", "bits_a"))],
                          F.explode(F.array("low", "high")).alias("hub")) \
                  .select("a", "size_a", "bits_a", F.col("hub.set").alias("b"), F.col("hub.size").alias("size_b"),
                          F.col("hub.bits").alias("bits_b")).where((F.col("a") != F.col("b")) & alike(percent))
    hubs = hubs.select("a", "b", estimate("bits_a", "bits_b").alias("likely")).groupBy("a").agg(
        F.max(F.struct("likely", "b"))["b"].alias("best"), F.min(F.when(F.col("likely") >= percent / 100, F.col("b"))).alias("first"))
    pairs = hubs.select("a", F.explode(F.array("best", "first")).alias("b")).dropna()
    pairs = staged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    paired = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set")
    links = confirmed(pairs, full_sets(docs, key, text, paired, words), percent)
    groups = connected(sets.select("set", F.col("set").alias("group")), links)

    placed = members.join(groups, "set")
    mixed = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    placed = staged(placed.join(mixed.select("bucket"), "bucket").select("bucket", "set", "group", "size"), "mixed")
    full = full_sets(docs, key, text, sets.join(placed.select("set").distinct(), "set"), words)
    placed = placed.join(staged(full.select("set", many_bits("grams").alias("bits")), "bits"), "set")
    fields = ("set", "group", "size", "bits")
    close = alike(percent, MANY_MINIMA)

    # Groups that two hubs of a bucket show to be close meet by their most similar pair, so that few large ones remain.
    hubs = placed.groupBy("bucket").agg(F.min(F.struct("group", "set", "size", "bits")).alias("low"),
                                        F.max(F.struct("group", "set", "size", "bits")).alias("high"))
    hubs = hubs.select("bucket", F.explode(F.array("low", "high")).alias("hub"))
    met = placed.select("bucket", *[F.col(c).alias(f"{c}_a") for c in fields]) \
                .join(hubs.select("bucket", *[F.col(f"hub.{c}").alias(f"{c}_b") for c in fields]), "bucket")
    met = met.where((F.col("group_a") != F.col("group_b")) & close) \
             .groupBy(F.least("group_a", "group_b"), F.greatest("group_a", "group_b")) \
             .agg(F.max(F.struct(estimate("bits_a", "bits_b", MANY_MINIMA), F.col("set_a").alias("a"), F.col("set_b").alias("b"))).alias("pair"))
    groups = connected(groups, confirmed(met.select("pair.a", "pair.b"), full, percent))

    placed = staged(placed.drop("group").join(groups, "set").join(sets.select("set", "bands"), "set"), "regrouped")
    fields = (*fields, "bands")
    one = lambda name: placed.select("bucket", *[F.col(c).alias(f"{c}_{name}") for c in fields])
    # A pair comes from the first of its common buckets only.
    first = F.col("bucket") == F.array_min(F.array_intersect("bands_a", "bands_b"))
    rest = one("a").join(one("b"), "bucket").where((F.col("group_a") < F.col("group_b")) & close & first)
    rest = rest.select(F.least("set_a", "set_b").alias("a"), F.greatest("set_a", "set_b").alias("b"))
    groups = connected(groups, confirmed(staged(rest, "pairs"), full, percent))

    named = groups.join(sets.select("set", "key"), "set")
    names = named.groupBy("group").agg(F.min("key").alias("component_id"))
    named = named.join(names, "group").select("set", "component_id")
    joined = rows.join(named.withColumn("full", F.lit(True)), (rows["set"] == named["set"]) & (F.col("size") > 0), "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key"))
    return joined.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"),
                         F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"))


@F.pandas_udf(ArrayType(LongType()))
def many_bits(batch: pd.Series) -> pd.Series:
    """The longer signatures of shingle sets."""
    return batch.map(lambda grams: two_bits(minima(grams.view("uint64"), MANY_MINIMA)))


def full_sets(docs: DataFrame, key: str, text: str, wanted: DataFrame, words: int) -> DataFrame:
    """(set, grams): the shingles of the wanted sets, from the texts of their first documents; no other text moves."""

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [shingles(w, words) for w in batch["words"]]
            digests = [np.uint64(xxhash.xxh3_64_intdigest(g.tobytes())).astype("int64") for g in grams]
            same = np.array(digests, dtype="int64") == batch["set"].to_numpy()
            yield pd.DataFrame({"set": batch["set"][same], "grams": [g.view("int64") for g, s in zip(grams, same) if s]})

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = wanted.select("set", F.col("key").alias("k")).join(texts, F.col("k").eqNullSafe(F.col("key")))
    found = found.select("set", word_hashes(F.col("text")).alias("words")).mapInPandas(full, "set bigint, grams array<bigint>")
    return staged(found.dropDuplicates(["set"]), "shingles")


def confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(full.select(F.col("set").alias("a"), F.col("grams").alias("grams_a")), "a") \
                .join(full.select(F.col("set").alias("b"), F.col("grams").alias("grams_b")), "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - shared
    return staged(both.where(shared * 100 >= union * percent).select("a", "b"), "links")
