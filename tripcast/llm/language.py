"""Language identification with a bit-sliced Bloom filter of character n-grams.

The filter holds one mask per slot, one bit per language.  Looking up an
n-gram takes the masks of its slots and keeps the bits they share: the answer
is every language that knows the n-gram.  A text goes to the language with the
most of its n-grams, after the hits that chance alone would give are taken
off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.texts import slices

OTHER = regex.compile(r"[^\p{L}\p{M}]+")
LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"
#: Odd multipliers that spread an n-gram's hash over its slots.
PROBES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype="uint64")


def letter_grams(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts in order, and where each text's begin and end.

    Texts are lower-cased; whatever is not a letter or a mark counts as one blank.
    """
    clean = [f" {OTHER.sub(' ', t.lower()).strip()} " if t and LETTER.search(t) else "" for t in texts]
    length = np.array([len(t) for t in clean], dtype="int64")
    points = np.frombuffer("".join(clean).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype("uint64")
    end = np.cumsum(length)
    begin = end - length
    if len(points) < n:
        return np.zeros(0, dtype="uint64"), np.zeros(len(clean), dtype="int64"), np.zeros(len(clean), dtype="int64")
    grams = np.zeros(len(points) - n + 1, dtype="uint64")
    for i in range(n):
        grams = grams * np.uint64(0x100000001B3) + points[i:len(points) - n + 1 + i]
    grams ^= grams >> np.uint64(29)
    return grams, np.minimum(begin, len(grams)), np.minimum(np.maximum(end - n + 1, begin), len(grams))


def is_short(text: Column, n: int) -> Column:
    """Whether a text has letters, but too few for a single n-gram."""
    letters = F.trim(F.regexp_replace(F.lower(text), OTHER.pattern, " "))
    return F.coalesce(text.rlike(LETTER.pattern) & (F.length(letters) + 2 < n), F.lit(False))


@dataclass
class LanguageFilter:
    """``slots[i, w]`` holds bit l % 64 of word w = l // 64 for every language l with an n-gram there.

    ``usual`` is the number of the most frequent language.
    """

    languages: list[str]
    n: int
    slots: np.ndarray
    usual: int = 0

    @classmethod
    def of(cls, languages: list[str], n: int, grams: np.ndarray, language: np.ndarray, usual: int = 0) -> LanguageFilter:
        size = 1 << max(12, int(16 * len(grams)).bit_length())
        slots = np.zeros((size, (len(languages) + 63) // 64), dtype="uint64")
        for at in cls._places(grams, size):
            np.bitwise_or.at(slots, (at, language // 64), np.uint64(1) << (language % 64).astype("uint64"))
        return cls(languages, n, slots, usual)

    @staticmethod
    def _places(grams: np.ndarray, size: int) -> list[np.ndarray]:
        shift = np.uint64(64 - (size.bit_length() - 1))
        return [(grams * p >> shift).astype("int64") for p in PROBES]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the share of its n-grams that the language knows.

        A text with letters but no n-gram goes to the most frequent language with share 0.
        """
        grams, begin, end = letter_grams(texts, self.n)
        found = np.full((len(grams), self.slots.shape[1]), ~np.uint64(0))
        for at in self._places(grams, len(self.slots)):
            found &= self.slots[at]
        total = np.maximum(end - begin, 1)
        shares = np.zeros((len(self.languages), len(texts)))
        for l in range(len(self.languages)):
            bit = np.uint64(l % 64)
            chance = ((self.slots[:, l // 64] >> bit) & np.uint64(1)).mean() ** len(PROBES)
            hits = np.concatenate([[0], np.cumsum((found[:, l // 64] >> bit) & np.uint64(1), dtype="int64")])
            shares[l] = np.clip(((hits[end] - hits[begin]) / total - chance) / max(1 - chance, 1e-9), 0, 1)
        best = shares.argmax(axis=0) if self.languages else np.zeros(len(texts), dtype="int64")
        known = (end > begin) & bool(self.languages)
        best = np.where(known, best, self.usual)
        names = [self.languages[b] if k or self.languages and t and LETTER.search(t) else UNDETERMINED
                 for b, k, t in zip(best, known, texts)]
        return names, np.where(known, shares.max(axis=0, initial=0.0), 0.0)


def learn_languages(labelled: DataFrame, text: str, language: str, n: int = 4, documents: int = 4000,
                    share: float = 2e-5, seed: int = 7) -> LanguageFilter:
    """Fit the filter on about ``documents`` texts of each language.

    An n-gram enters for a language if it makes up at least ``share`` of that
    language's n-grams, so no language brings more than 1 / share of them,
    however large the corpus.  Rows without text or language teach nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    names = sorted(counts)
    number = {name: i for i, name in enumerate(names)}
    sample = rows.sampleBy("language", {name: min(1.0, documents / counts[name]) for name in names}, seed)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch, "text"):
                for name, own in part.groupby("language"):
                    grams, begin, end = letter_grams(own["text"].tolist(), n)
                    inside = np.zeros(len(grams) + 1, dtype="int64")
                    np.add.at(inside, begin, 1)
                    np.add.at(inside, end, -1)
                    gram, times = np.unique(grams[np.cumsum(inside[:-1]) > 0], return_counts=True)
                    yield pd.DataFrame({"language": number[name], "gram": gram.view("int64"), "n": times})

    if not names:
        return LanguageFilter.of([], n, np.zeros(0, dtype="uint64"), np.zeros(0, dtype="int64"))
    grams = sample.mapInPandas(count, "language int, gram bigint, n bigint") \
                  .groupBy("language", "gram").agg(F.sum("n").alias("n")).persist()
    totals = grams.groupBy("language").agg(F.sum("n").alias("total"))
    common = grams.join(totals, "language").where(F.col("n") >= share * F.col("total")).select("language", "gram").toPandas()
    grams.unpersist()
    usual = number[max(names, key=counts.get)]
    return LanguageFilter.of(names, n, common["gram"].to_numpy("int64").view("uint64"), common["language"].to_numpy("int64"), usual)


def identify_languages(docs: DataFrame, text: str, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row; columns of the same names are replaced.

    A text that is null or has no letter is ``und`` with score 0.  Only the text decides.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 / share n-grams a language at most

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [shared.value.predict(part["text"].tolist())
                     for part in slices(pd.DataFrame({"text": batch.where(batch.notna(), None)}), "text")]
            yield pd.DataFrame({"lang_pred": [x for names, _ in parts for x in names],
                                "score": np.concatenate([s for _, s in parts]) if parts else []})

    return kept.withColumn("_found", predict(text)).select(*kept.columns, "_found.*")
