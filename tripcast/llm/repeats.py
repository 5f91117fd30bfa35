"""Remove word sequences that an earlier document holds too, found with prefix-partitioned suffix trees.

All windows of ``length`` words are suffixes of one large tree.  They are dealt to parts by a short prefix taken from
inside each window: its gram of two words with the smallest hash, which equal windows share.  Where too many windows share
a gram, a longer one is taken, up to the whole window, so no part outgrows a task's memory.  Neighbouring windows with
the same gram travel as one stretch of text.

A part grows its subtree word by word.  A branch that only one document reaches is dropped; the nodes left at depth
``length`` are the repeats, each with all its occurrences, and adjoining ones merge to repeats of any length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.texts import slices

MIX = np.uint64(0x9E3779B97F4A7C15)
MOST_BUCKETS = 1 << 24
#: Stands for a null key.
LAST = 2 ** 63 - 1


class WordHashes(dict):
    """64-bit hash of each word, computed once; emptied when it has grown too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype="uint64", count=len(words))


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    out = words[:len(words) - size + 1] * MIX
    for i in range(1, size):
        out = (out ^ (out >> np.uint64(29)) ^ words[i:i + len(out)]) * MIX
    return out ^ (out >> np.uint64(32))


def smallest_gram(words: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` words the place and the hash of its smallest gram, the first one on a tie."""
    low = grams(words, size)
    at = np.arange(len(low))
    width, reach = length - size + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        later = low[step:] < low[:-step]
        low, at = np.where(later, low[step:], low[:-step]), np.where(later, at[step:], at[:-step])
        reach += step
    return at, low


def gram_sizes(length: int) -> list[int]:
    """Prefix lengths from short to long; the last one is the whole window."""
    return sorted({min(2, length), min(5, length), length})


def stretches(words: np.ndarray, owner: np.ndarray, length: int, crowded: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Cut concatenated texts into stretches of windows that share a prefix: hash of the prefix, first word, windows.

    ``crowded`` tells for each prefix length but the last which buckets of prefixes hold too many windows.
    """
    windows = len(words) - length + 1
    if windows < 1:
        none = np.zeros(0, dtype="int64")
        return none.view("uint64"), none, none
    place, prefix, free = np.zeros(windows, dtype="int64"), np.zeros(windows, dtype="uint64"), np.ones(windows, dtype=bool)
    for level, size in enumerate(gram_sizes(length)):
        at, low = smallest_gram(words, size, length)
        place = np.where(free, at * 4 + level, place)
        prefix = np.where(free, low, prefix)
        if level < len(crowded):
            free &= crowded[level][(low % np.uint64(len(crowded[level]))).astype("int64")]
        if not free.any():
            break
    inside = np.flatnonzero(owner[:windows] == owner[length - 1:])
    begins = np.r_[True, (np.diff(place[inside]) != 0) | (np.diff(inside) != 1)][:len(inside)]
    first = np.flatnonzero(begins)
    return prefix[inside[first]], inside[first], np.diff(np.r_[first, len(inside)])


def repeated(word: np.ndarray, starts: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` have their first ``length`` words in common with one of smaller ``order``.

    The tree grows downwards: suffixes below one node share their words so far.  Nodes that hold suffixes of
    one ``order`` only can't lead to a repeat and are cut off.
    """
    again = np.zeros(len(starts), dtype=bool)
    alive, node, nodes, depth = np.arange(len(starts)), np.zeros(len(starts), dtype="int64"), 1, 0
    symbols = int(word.max(initial=0)) + 1
    least = order
    while depth < length and len(alive):
        # Branches grow by as many words at once as one number can tell apart.
        child, nodes = node * symbols + word[starts[alive] + depth], nodes * symbols
        depth += 1
        while depth < length and nodes * symbols < 1 << 62:
            child, nodes = child * symbols + word[starts[alive] + depth], nodes * symbols
            depth += 1
        by = np.argsort(child)
        child, alive = child[by], alive[by]
        first = np.flatnonzero(np.r_[True, child[1:] != child[:-1]])
        size = np.diff(np.r_[first, len(child)])
        orders = order[alive]
        low, high = np.minimum.reduceat(orders, first), np.maximum.reduceat(orders, first)
        several = low != high
        kept = np.repeat(several, size)
        nodes = int(several.sum())
        node, alive, least = np.repeat(np.arange(nodes), size[several]), alive[kept], np.repeat(low[several], size[several])
    again[alive] = order[alive] > least[:len(alive)]
    return again


def crowded_prefixes(rows: DataFrame, length: int, most: int) -> list[np.ndarray]:
    """For each prefix length but the last, the buckets of prefixes in which over ``most`` stretches begin."""
    sizes = gram_sizes(length)[:-1]
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = min(MOST_BUCKETS, max(1024, 2 * total // most))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, found = WordHashes(), np.zeros((len(sizes), buckets), dtype="int64")
        for batch in batches:
            for part in slices(batch, "text", 3_000_000):
                texts = [t.split() for t in part["text"]]
                words = hashes.of([w for t in texts for w in t])
                if len(words) < length:
                    continue
                for level, size in enumerate(sizes):
                    at, low = smallest_gram(words, size, length)
                    new = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
                    found[level] += np.bincount((low[new] % np.uint64(buckets)).astype("int64"), minlength=buckets)
        level, bucket = np.nonzero(found)
        yield pd.DataFrame({"level": level, "bucket": bucket, "n": found[level, bucket]})

    counts = rows.select("text").mapInPandas(count, "level int, bucket int, n bigint").groupBy("level", "bucket").agg(F.sum("n").alias("n"))
    usual = total // (6 * buckets)
    out = [np.zeros(buckets, dtype=bool) for _ in sizes]
    for level, bucket, _ in counts.where(F.col("n") > most + 4 * usual).collect():
        out[level][bucket] = True
    return out


def pressed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 3)


def opened(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=kind)


def repeated_runs(rows: DataFrame, length: int, most: int) -> DataFrame:
    """(order, tag, start, words): spans of each text made of windows that also start in a text of smaller ``order``."""
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(16, math.ceil(total / 6_000_000))
    crowded = crowded_prefixes(rows, length, most)
    fields = ["part", "order", "tag", "first", "windows", "text"]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What each part must compare; within a slice only the first text sends a stretch that several hold."""
        hashes, turn = WordHashes(), 0
        for batch in batches:
            for part in slices(batch, "text", 3_000_000):
                texts = [t.split() for t in part["text"]]
                words = [w for t in texts for w in t]
                count = np.array([len(t) for t in texts])
                owner, begin = np.repeat(np.arange(len(texts)), count), np.cumsum(count) - count
                prefix, first, windows = stretches(hashes.of(words), owner, length, crowded)
                whole = [b" ".join(words[a:a + n]) for a, n in zip(first.tolist(), (windows + length - 1).tolist())]
                held = owner[first]
                order, tag = part["order"].to_numpy()[held], part["tag"].to_numpy()[held]
                place = first - begin[held]
                least: dict[bytes, int] = {}
                for text, o in zip(whole, order.tolist()):
                    if o < least.get(text, o + 1):
                        least[text] = o
                told = order > np.fromiter(map(least.__getitem__, whole), dtype="int64", count=len(whole))
                if told.any():
                    turn += 1
                    yield pd.DataFrame([[-1 - int(order[told][0] + turn) % parts, pressed(order[told]), pressed(tag[told]),
                                         pressed(place[told]), pressed(windows[told]), None]], columns=fields)
                asked = np.flatnonzero(~told)
                to = (prefix[asked] % np.uint64(parts)).astype("int64")
                by = np.argsort(to, kind="stable")
                edges = np.searchsorted(to[by], np.arange(parts + 1))
                for p in np.flatnonzero(np.diff(edges)).tolist():
                    chosen = asked[by[edges[p]:edges[p + 1]]]
                    text = zstandard.compress(b"\n".join([whole[i] for i in chosen.tolist()]), 3)
                    yield pd.DataFrame([[p, pressed(order[chosen]), pressed(tag[chosen]), pressed(place[chosen]),
                                         pressed(windows[chosen]), text]], columns=fields)

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        order, tag, first, windows = (np.concatenate([opened(x, kind) for x in part[c]])
                                      for c, kind in (("order", "int64"), ("tag", "int32"), ("first", "int64"), ("windows", "int64")))
        if part["text"].iloc[0] is None:
            return pd.DataFrame({"order": order, "tag": tag, "start": first, "words": windows + length - 1})
        codes: dict[bytes, int] = {}
        word = np.concatenate([np.fromiter((codes.setdefault(w, len(codes)) for w in zstandard.decompress(text).split()), dtype="int64")
                               for text in part["text"]])
        size = windows + length - 1
        inside = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        stretch = np.repeat(np.arange(len(windows)), windows)
        again = repeated(word, (np.cumsum(size) - size)[stretch] + inside, order[stretch], length)
        hit = np.flatnonzero(again)
        begins = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(stretch[hit]) != 0)][:len(hit)])
        run, at = np.diff(np.r_[begins, len(hit)]), hit[begins]
        return pd.DataFrame({"order": order[stretch[at]], "tag": tag[stretch[at]], "start": first[stretch[at]] + inside[at],
                             "words": run + length - 1})

    dealt = rows.mapInPandas(deal, "part int, order binary, tag binary, first binary, windows binary, text binary")
    return dealt.groupBy("part").applyInPandas(compare, "order bigint, tag int, start int, words int")


def remove_repeated_words(docs: DataFrame, key: str, text: str, length: int = 13, most: int = 200_000) -> DataFrame:
    """Cut from every text the words covered by a window of ``length`` words that also starts in a text of smaller key.

    One row per document: the key, ``kept`` (the words that remain, joined by single spaces), ``n_words`` and
    ``n_removed``.  Words are runs of anything but ASCII white space and compare exactly.  Windows are judged on the
    input and never cross documents.  Keys are whole numbers; a null key counts as larger than all others, and documents
    with equal keys do not remove from one another.  A null text has no words.  Other columns are ignored.  ``most`` is
    the number of stretches beyond which a prefix is divided by a longer one.
    """
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(LAST)).alias("order"),
                       F.hash(whole).alias("tag"), whole.alias("text"))
    runs = repeated_runs(rows, length, most)
    runs = runs.groupBy("order", "tag").agg(F.collect_list(F.struct("start", "words")).alias("runs")).select(
        "order", "tag", "runs.start", "runs.words")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch, "text", 3_000_000):
                kept, total, removed = [], [], []
                for t, starts, sizes in zip(part["text"], part["start"], part["words"]):
                    words = t.split()
                    gone = np.zeros(len(words) + 1, dtype="int64")
                    if starts is not None:
                        np.add.at(gone, starts, 1)
                        np.add.at(gone, starts + sizes, -1)
                    stays = np.cumsum(gone[:-1]) == 0
                    kept.append(b" ".join([words[i] for i in np.flatnonzero(stays).tolist()]).decode("utf-8", "replace"))
                    total.append(len(words))
                    removed.append(len(words) - int(stays.sum()))
                yield pd.DataFrame({"order": part["order"], "kept": kept, "n_words": total, "n_removed": removed})

    kind = docs.schema[key].dataType.simpleString()
    out = rows.join(runs, ["order", "tag"], "left").select("order", "text", "start", "words").mapInPandas(
        cut, "order bigint, kept string, n_words bigint, n_removed bigint")
    return out.select(F.when(F.col("order") != LAST, F.col("order")).cast(kind).alias(key), "kept", "n_words", "n_removed")
