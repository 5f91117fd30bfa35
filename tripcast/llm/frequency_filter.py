"""A language model in a log-frequency Bloom filter.

An n-gram of count c is entered once for every step of a logarithmic scale up
to c.  Its count is read back by asking for step 1, 2, 3, ... until the filter
says no.  The filter has a fixed largest size, so it can be sent to every
worker whatever the size of the corpus.  The rarest n-grams, if it cannot hold
them, stay in a table that is joined to the n-grams of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.texts import staged, word_hashes

#: Each step of the scale is half as much again as the one before.
STEP = 1.5
PROBES = 4
SEGMENT_BITS = 1 << 20
#: The closing token, which no word can equal.
END = ""


def steps(count: np.ndarray) -> np.ndarray:
    """Steps of the scale up to a count: 1 for 1, then one more for every half again."""
    return 1 + np.floor(np.log(np.maximum(count, 1)) / math.log(STEP) + 1e-9).astype("int64")


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    x = values.astype("uint64")
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def entry_bit(grams: np.ndarray, step: int, probe: int) -> np.ndarray:
    """Number, within the gram's segment, of one bit of the entry for a step."""
    salt = np.uint64((step * PROBES + probe) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    return (mix(grams.view("uint64") + salt) % np.uint64(SEGMENT_BITS)).astype("int64")


@dataclass
class FrequencyFilter:
    """``bits`` holds the segments one after the other; ``prior`` is the weight of single words beside pairs.

    N-grams of steps below ``least`` are not held.
    """

    bits: np.ndarray
    tokens: int
    distinct: int
    prior: float
    least: int = 1

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The step of each n-gram's count; 0 if it was never seen or is not held."""
        level = np.zeros(len(grams), dtype="int64")
        segments = len(self.bits) * 8 // SEGMENT_BITS
        asked = np.arange(len(grams))
        base = (mix(grams) % np.uint64(segments)).astype("int64") * SEGMENT_BITS
        step = 1
        while len(asked):
            for i in range(PROBES):
                at = base[asked] + entry_bit(grams[asked], step, i)
                asked = asked[(self.bits[at >> 3] >> (at & 7).astype("uint8") & 1).astype(bool)]
            level[asked] = step
            step += 1
        return np.where(level < self.least, 0, level)  # a lower answer is a chance hit

    def counts(self, grams: np.ndarray, rare: pd.Series) -> np.ndarray:
        """About how often each n-gram was seen; ``rare`` has the steps of n-grams that are not held."""
        level = self.levels(grams)
        if len(rare):
            at = np.flatnonzero(level == 0)
            level[at] = rare.reindex(grams[at], fill_value=0)
        return np.where(level > 1, STEP ** (level - 0.5), level)

    def log_probabilities(self, words: np.ndarray, at: np.ndarray, before: np.ndarray, rare: pd.Series) -> np.ndarray:
        """log10 P(words[at] | words[before]): pair counts smoothed towards the single word's probability."""
        seen = self.counts(word_key(words), rare)
        single = ((seen + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))[at]
        asked = np.flatnonzero((seen > 0)[before] & (seen > 0)[at])
        pair = np.zeros(len(at))
        pair[asked] = self.counts(pair_key(words[before[asked]], words[at[asked]]), rare)
        return np.log10((pair + self.prior * single) / (np.maximum(seen[before], pair) + self.prior))


# Keys of both kinds of n-gram.  A pair holds 32 bits of either word's hash.
def word_key(words: np.ndarray) -> np.ndarray:
    return mix(words.view("uint64") ^ np.uint64(1)).view("int64")


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first & ~np.int64(0xFFFFFFFF)) | (second & np.int64(0xFFFFFFFF))


def learn(texts: DataFrame, words: DataFrame, tokens: int, distinct: int, most_bits: int = 1 << 28,
          prior: float = 1000.0) -> tuple[FrequencyFilter, DataFrame | None]:
    """Count word pairs over all texts and enter them, with the counts of single words, into a filter.

    ``texts.w`` are the hashes of a text's words and end; ``words`` (word, n) are the exact counts.  Eight bits an entry
    keep wrong answers near one in forty.  If all entries would need more than ``most_bits``, the n-grams of the lowest
    counts are returned beside the filter, as a table of ``gram`` and ``level``.
    """
    before = F.concat(F.array(F.xxhash64(F.lit(END))), F.slice("w", F.lit(1), F.size("w") - 1))
    pairs = F.zip_with(before, "w", lambda a, b: a.bitwiseAND(~0xFFFFFFFF).bitwiseOR(b.bitwiseAND(0xFFFFFFFF)))
    pairs = texts.select(F.explode(pairs).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    pairs = staged(pairs, "pairs")
    # Every word, the end included, comes before as many tokens as it has occurrences, so pairs need no counts of their own
    # for the word before.
    grams = words.select(F.lit(True).alias("single"), F.col("word").alias("gram"), "n") \
                 .unionAll(pairs.select(F.lit(False), "gram", "n"))
    level = (F.floor(F.log(F.col("n")) / math.log(STEP) + 1e-9) + 1).cast("int")
    sizes = {r["level"]: r["count"] for r in grams.groupBy(level.alias("level")).count().collect()}
    least, entries = max(sizes, default=1) + 1, 0
    while least > 1 and entries + sizes.get(least - 1, 0) * (least - 1) <= most_bits // 8:
        least -= 1
        entries += sizes.get(least, 0) * least
    segments = 1 << max(0, math.ceil(math.log2(max(1, entries * 8 / SEGMENT_BITS))))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            gram = batch["gram"].to_numpy("int64")
            gram = np.where(batch["single"].to_numpy(), word_key(gram), gram)
            yield pd.DataFrame({"segment": (mix(gram) % np.uint64(segments)).astype("int32"), "gram": gram, "n": batch["n"]})

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        gram, level = part["gram"].to_numpy("int64"), steps(part["n"].to_numpy())
        held = np.zeros(SEGMENT_BITS, dtype=bool)
        for step in range(1, int(level.max()) + 1):
            for probe in range(PROBES):
                held[entry_bit(gram[level >= step], step, probe)] = True
        return pd.DataFrame({"segment": part["segment"].iloc[:1], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    def levelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in keyed(batches):
            yield pd.DataFrame({"gram": batch["gram"], "level": steps(batch["n"].to_numpy())})

    filled = grams.where(level >= least).mapInPandas(keyed, "segment int, gram bigint, n bigint") \
                  .groupBy("segment").applyInPandas(fill, "segment int, bits binary")
    bits = np.zeros((segments, SEGMENT_BITS // 8), dtype="uint8")
    for row in filled.toLocalIterator():
        bits[row["segment"]] = np.frombuffer(row["bits"], dtype="uint8")
    rare = grams.where(level < least).mapInPandas(levelled, "gram bigint, level int") if least > 1 else None
    return FrequencyFilter(bits.reshape(-1), tokens, distinct, prior, least), rare


def in_parts(texts: pd.Series) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """About a million tokens at a time: the texts, their distinct words, the places in these of every token and of the
    one before it (before the first comes the end), and where each text ends."""
    size = texts.str.len().to_numpy()
    edges = np.flatnonzero(np.diff(np.cumsum(size) // 1_000_000)) + 1
    for first, last in zip([0, *edges], [*edges, len(size)]):
        end = np.cumsum(size[first:last])
        own, at = np.unique(np.concatenate(texts.iloc[first:last].to_numpy()).astype("int64"), return_inverse=True)
        before = np.roll(at, 1)
        before[end - size[first:last]] = at[end - 1]
        yield slice(first, last), own, at, before, end


def rare_grams(docs: DataFrame, model: Broadcast, rare: DataFrame) -> DataFrame:
    """For every ``key`` the n-grams of its text that are in ``rare``, with their steps, as ``found``."""
    @F.pandas_udf("array<bigint>")
    def unanswered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held = model.value[0]
        for batch in batches:
            out = []
            for _, own, at, before, end in in_parts(batch):
                text = np.repeat(np.arange(len(end)), np.diff(end, prepend=0))
                single, pair = word_key(own), pair_key(own[before], own[at])
                grams = np.concatenate([np.where(held.levels(single) == 0, single, 0)[at], np.where(held.levels(pair) == 0, pair, 0)])
                asked = pd.DataFrame({"text": np.tile(text, 2), "gram": grams})[grams != 0].drop_duplicates().sort_values("text")
                out += np.split(asked["gram"].to_numpy(), np.searchsorted(asked["text"], np.arange(1, len(end))))
            yield pd.Series(out, dtype=object)

    asked = docs.select("key", F.explode(unanswered("w")).alias("gram"))
    return asked.join(rare, "gram").groupBy("key").agg(F.collect_list(F.struct("gram", "level")).alias("found")) \
                .select("key", "found.gram", "found.level")


def score_texts(docs: DataFrame, text: str, training: str, frequent: float = 1e-6, **settings) -> DataFrame:
    """Add what a language model learned from the rows where ``training`` is true thinks of every text.

    Added columns: ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (exact counts of single words with half a count added) and ``score`` (word pairs from the frequency
    filter), both log10 probabilities of the whole text.  A null or empty text is its end alone.  Columns of the same
    names are replaced.  Without training rows every token is unseen.

    Exact counts of words that make up at least ``frequent`` of all tokens (1 / frequent of them at most) go to every
    worker; the others, none of which is common, are joined.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in (*added, text)]
    # Splitting and hashing a text costs more than reading its hashes again, which all three passes need.
    docs = staged(docs.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("key"), F.col(training).alias("learned"),
                              F.concat(word_hashes(F.col(text)), F.array(F.xxhash64(F.lit(END)))).alias("w")), "hashes", dictionary_mb=16)
    texts = docs.where("learned").select("w")
    words = texts.select(F.explode("w").alias("word")) \
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = staged(words, "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = words.where(F.col("n") >= frequent * tokens).toPandas().sort_values("word")
    model, left = learn(texts, words, tokens, distinct, **settings)
    shared = docs.sparkSession.sparkContext.broadcast(
        (model, common["word"].to_numpy("int64"), common["n"].to_numpy("int64")))

    @F.pandas_udf("known bigint, base double, score double, rare array<bigint>")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        model, word, count = shared.value
        for batch, grams, levels in batches:
            out = []
            for part, own, at, before, end in in_parts(batch):
                begin = np.r_[0, end[:-1]]
                gram, level = (np.concatenate([np.zeros(0, dtype="int64"), *x.iloc[part].dropna()]) for x in (grams, levels))
                rare = pd.Series(level, index=gram)
                rare = rare[~rare.index.duplicated()]
                place = np.minimum(np.searchsorted(word, own), max(len(word) - 1, 0))
                known = word[place] == own if len(word) else np.zeros(len(own), dtype=bool)
                base = np.where(known, np.log10((count[place] if len(word) else 0) + 0.5), 0.0)
                joined = np.flatnonzero(~known[at])
                total = lambda x: np.add.reduceat(x, begin)
                out.append(pd.DataFrame({
                    "known": total(known[at].astype("int64")), "base": total(base[at]),
                    "score": total(model.log_probabilities(own, at, before, rare)),
                    "rare": np.split(own[at[joined]], np.searchsorted(joined, end[:-1]))}))
            yield pd.concat(out, ignore_index=True)

    if left is None:
        docs = docs.select("*", *[F.lit(None).cast("array<bigint>").alias(c) for c in ("gram", "level")])
    else:
        docs = docs.join(rare_grams(docs, shared, left), "key", "left")
    judged = docs.select("row", "key", F.size("w").alias("n"), judge("w", "gram", "level").alias("j"))
    single = judged.select("key", F.struct("row", "n", "j.known", "j.base", "j.score").alias("doc"),
                           F.posexplode_outer("j.rare").alias("at", "word")) \
                   .select("key", "word", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("doc")).alias("doc"))
    counts = words.where(F.col("n") < frequent * tokens).select("word", F.col("n").alias("count"))
    rest = F.when(F.col("word").isNotNull(), F.log10(F.coalesce("count", F.lit(0)) + 0.5)).otherwise(0.0)
    summed = single.join(counts, "word", "left").groupBy("key").agg(
        F.first("doc", ignorenulls=True).alias("doc"), F.count("count").alias("found"), F.sum(rest).alias("rest"))
    floor = math.log10(tokens + 0.5 * (distinct + 1))
    return summed.select(
        "doc.row.*", F.col("doc.n").cast("bigint").alias("n_tokens"), (F.col("doc.known") + F.col("found")).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("doc.base") + F.col("rest") - F.col("doc.n") * floor).alias("base_score"), F.col("doc.score").alias("score"))
