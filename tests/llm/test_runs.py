"""Periodic runs against a plain scan of every period.  All texts are made up."""

import random

import numpy as np

from tripcast.llm.runs import collapse_runs, find_runs, lyndon_lengths


def by_scan(words, least, exponent):
    """All (start, length, period) by trying every period."""
    n, out = len(words), []
    for period in range(1, n):
        i = 0
        while i + period < n:
            if words[i] != words[i + period]:
                i += 1
                continue
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            shorter = any(all(words[x] == words[x + q] for x in range(i, i + length - q)) for q in range(1, period))
            if length >= max(least, exponent * period) and not shorter:
                out.append((i, length, period))
            i = j + 1
    return sorted(out)


def random_text(pick, longest=40):
    words = [pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(pick.randint(0, longest))]
    if len(words) > 5 and pick.random() < 0.7:
        a = pick.randrange(len(words))
        period = min(pick.randint(1, 6), len(words) - a)
        words = [w if i < a else words[a + (i - a) % period] for i, w in enumerate(words)]
    return words


def test_lyndon_lengths():
    pick = random.Random(1)
    for _ in range(500):
        word = random_text(pick, 14)
        n = len(word)
        want = [next((j for j in range(i + 1, n) if word[j:] < word[i:]), n) - i for i in range(n)]
        assert lyndon_lengths(np.array(word, dtype="int64")).tolist() == want


def test_runs_of_many_texts():
    pick = random.Random(2)
    for _ in range(300):
        texts = [random_text(pick) for _ in range(4)]
        begin = np.cumsum([0] + [len(t) for t in texts])
        owner = np.repeat(np.arange(4), np.diff(begin))
        for least, exponent in ((6, 4), (2, 2), (5, 3)):
            want = [(b + s, n, p) for b, t in zip(begin.tolist(), texts) for s, n, p in by_scan(t, least, exponent)]
            found = find_runs(np.array(sum(texts, []), dtype="int64"), owner, least, exponent)
            assert sorted(map(tuple, found.tolist())) == sorted(want)


def test_collapsed_texts(spark):
    pick = random.Random(3)
    texts = [" ".join(f"w{w}" for w in random_text(pick)) for _ in range(60)]
    texts += [None, "", " \t", "no no no no no no", "漢 a 漢 a 漢 a 漢 a\n漢", "long " * 30_000, "a b c " * 5 + "d", "a b c " * 5 + "d"]
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)], "id bigint, text string, start string").repartition(3)
    rows = collapse_runs(docs, "text").collect()
    assert len(rows) == len(texts) and all(r["start"] == "x" for r in rows)
    got = sorted((r["text"] or "", [tuple(x) for x in r["found"]["runs"]], r["found"]["collapsed"], r["found"]["n_words"]) for r in rows)
    want = []
    for text in texts:
        words = (text or "").split()
        runs = by_scan(words, 6, 4) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        want.append((text or "", runs, " ".join(w for i, w in enumerate(words) if i not in gone), len(words)))
    assert got == sorted(want)
    assert collapse_runs(docs.limit(0), "text").count() == 0
