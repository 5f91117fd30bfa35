"""Importance resampling and the radix sort behind it against plain calculations.  All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripcast.llm import radix
from tripcast.llm.importance import resample


@pytest.mark.parametrize("low, high", [(-3, 3), (0, 10 ** 6), (-2 ** 63, 2 ** 63 - 1)])
def test_ranks_follow_the_order(spark, monkeypatch, low, high):
    monkeypatch.setattr(radix, "MOST_ROWS", 7)
    pick = random.Random(high)
    draw = lambda: None if pick.random() < 0.1 else pick.randint(low, high)
    rows = [(draw(), draw(), str(i)) for i in range(300)]
    out = radix.ranked(spark.createDataFrame(rows, "a bigint, b bigint, rank string").repartition(4), [("a", True), ("b", False)]).collect()
    out = [(r["a"], r["b"]) for r in sorted(out, key=lambda r: r["rank"])]
    down, up = (lambda x: (x is None, -(x or 0))), (lambda x: (x is None, x or 0))
    assert out == sorted(((a, b) for a, b, _ in rows), key=lambda r: (down(r[0]), up(r[1])))


def test_ranks_of_equal_and_of_no_rows(spark):
    same = spark.range(50).select(F.lit(None).cast("int").alias("a"))
    assert sorted(r["rank"] for r in radix.ranked(same, [("a", True)]).collect()) == list(range(1, 51))
    assert radix.ranked(same.limit(0), [("a", True)]).collect() == []


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("runs", [1, 2])
def test_likest_documents_are_drawn(spark, runs):
    pick = random.Random(5)
    text = lambda: " ".join(pick.choice(["Sun", "ox-cart", "É", "漢字", "a1", "THE", "of", "{x}"]) for _ in range(pick.randint(0, 60)))
    docs = [(i, text()) for i in range(150)] + [(200, None), (201, ""), (202, "x " * 9000), (None, text() + " a b" * 20), (3, "--")]
    target = [("sun sun THE",), (None,), ("漢字 of",)]
    buckets = 50

    def features(t):
        w = words(t)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, runs + 1) for i in range(len(w) - n + 1)]

    s, t = (Counter(b for *_, x in rows for b in features(x)) for rows in (docs, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1.0) * (s.total() + buckets) / ((s[b] + 1.0) * (t.total() + buckets))))
    want = []
    for key, x in docs:
        found = features(x)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        want.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long = sorted((w for w, (_, x) in zip(want, docs) if len(words(x)) >= 20), key=lambda w: (-w[3], w[0] is None, w[0]))
    for i, w in enumerate(long[:30 * len(long) // 100], 1):
        w[4] = i
    frame = spark.createDataFrame([(k, x, 1, "y") for k, x in docs], "id bigint, text string, rank int, key string").repartition(4)
    out = resample(frame, "id", "text", spark.createDataFrame(target, "words string"), "words", percent=30, seed=7, runs=runs, buckets=buckets)
    assert sorted(map(list, out.collect()), key=repr) == sorted(want, key=repr)


def test_no_documents(spark):
    none = spark.createDataFrame([], "id bigint, text string")
    assert resample(none, "id", "text", none, "text").collect() == []
