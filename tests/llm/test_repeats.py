"""Repeated word sequences against a plain scan of all windows.  All texts are made up."""

import random

import pytest

from tripcast.llm.repeats import remove_repeated_words


def by_scan(rows, length):
    """Expected (key, kept, words, removed) of every row."""
    last = float("inf")
    order = lambda key: last if key is None else key
    first = {}
    for key, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            first[window] = min(first.get(window, last), order(key))
    out = []
    for key, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < order(key):
                gone.update(range(i, i + length))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((key, kept, len(words), len(gone)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    word = lambda n: " ".join(pick.choice("the of a ox ünï 漢字 sun".split()) for _ in range(n))
    passages = [word(pick.randint(3, 30)) for _ in range(6)]
    out = [(i, " ".join([word(pick.randint(0, 40)), pick.choice(passages), word(pick.randint(0, 9))])) for i in range(80)]
    hot = word(60)
    out += [(200 + i, hot) for i in range(20)] + [(300 + i, f"{hot} {word(1)} {hot[:80]}") for i in range(20)]
    out += [(400, None), (401, ""), (402, " \t\n "), (403, "one"), (404, word(5000)), (404, word(40)), (None, hot), (None, word(30)),
            (405, hot.replace(" ", " \n")), (200, hot)]
    pick.shuffle(out)
    return out


@pytest.mark.parametrize("length, most", [(13, 200_000), (13, 3), (4, 10), (1, 100)])
def test_words_of_earlier_documents_go(spark, rows, length, most):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "id bigint, text string, kept string, start int").repartition(5)
    out = remove_repeated_words(docs, "id", "text", length, most)
    assert sorted(map(tuple, out.collect()), key=repr) == by_scan(rows, length)


def test_no_documents(spark):
    assert remove_repeated_words(spark.createDataFrame([], "id int, text string"), "id", "text").collect() == []
