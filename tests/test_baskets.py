"""Association rules against a count of every item set."""

import itertools
import os
from collections import Counter, defaultdict

import pytest

from tripcast.plans import summaries
from tripcast.sources.scans import raw_scans


@pytest.mark.parametrize("tables, support, confidence", [("sf0.001", "0.01", "0.5"), ("sf0.001", "0.02", "0.1"), ("odd", "0.01", "0.5")])
def test_rules_match_a_count_of_all_sets(spark, data_root, tables, support, confidence):
    base = os.path.join(data_root, tables)
    baskets = defaultdict(set)
    for r in raw_scans(spark, base).select("visit_number", "scan_count", "fineline_number").collect():
        basket = baskets[r["visit_number"]]
        if (r["scan_count"] or 0) > 0 and r["fineline_number"] is not None:
            basket.add(r["fineline_number"])
    total = len(baskets)
    frequent = lambda n: n >= float(support) * total - 1e-9
    found = {(i,): n for i, n in Counter(i for b in baskets.values() for i in b).items() if frequent(n)}
    level = dict(found)
    while level:
        singles = {i for s in level for i in s}
        size = len(next(iter(level))) + 1
        counts = Counter(s for b in baskets.values() for s in itertools.combinations(sorted(b & singles), size))
        level = {s: n for s, n in counts.items() if frequent(n)}
        found.update(level)
    want = {}
    for items, n in found.items():
        for c in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != c)
            if n >= float(confidence) * found[rest] - 1e-9:
                want["_".join(map(str, rest)), c] = (n, n / total, n / found[rest], n / found[rest] / (found[(c,)] / total))
    got = {(r["antecedent"], r["consequent"]): tuple(r)[2:] for r in summaries.frequent_fineline_rules(spark, base, support, confidence).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert want or tables == "odd"
