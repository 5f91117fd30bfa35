"""The small basket table: bag, affinity and exclusive-item rules on hand-checked values."""

import pytest
from pyspark.sql import functions as F

from tripcast.operators import features as X
from tripcast.operators import vocab as V

# A made-up eight-visit basket table (not real till data).
ROWS = [
    (1, "train", 3, 1, "Friday", 1, "DAIRY", 10),
    (2, "train", 3, 1, "Friday", 2, "DAIRY", 20),
    (3, "train", 3, 2, "Sunday", -1, "SHOES", 30),
    (4, "train", 12, 3, "Saturday", 1, "DAIRY", 10),
    (5, "train", 12, 3, "Saturday", -1, "DAIRY", 10),
    (6, "train", 12, 3, "Saturday", 1, "SHOES", 20),
    (7, "train", 12, 4, "Monday", 1, "CANDY, GUM", 40),
    (8, "train", 999, 5, "Monday", 1, None, None),
    (9, "train", 999, 6, "Tuesday", 1, "DAIRY", 10),
    (10, "test", None, 7, "Sunday", 1, "DAIRY", 10),
    (11, "test", None, 7, "Sunday", 2, "SHOES", 40),
    (12, "test", None, 8, "Friday", 1, "TOYS", 50),
]
SCHEMA = ("line_id long, split string, trip_type int, visit_number long, weekday string, scan_count int, "
          "department_description string, fineline_number int")
FINE = {"fineline_number": "fineline_number"}


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("upc", F.lit(None).cast("long"))


def test_bulk_staples_exclusive_universal(lines):
    bulk = X.bulk_items(lines, FINE)
    assert {r["item"] for r in bulk.collect()} == {"40"}
    train = lines.where("split = 'train'")
    staples = {(r["trip_type"], r["item"]) for r in X.class_staples(train, bulk, FINE).collect()}
    assert staples == {(3, "10"), (3, "20"), (12, "20"), (999, "10")}
    excl = {(r["item"], r["exclusive_class"]) for r in X.exclusive_item_list(train, FINE).collect()}
    assert excl == {("30", 3), ("40", 12)}
    universal = {r["item"] for r in V.universal_values(train, FINE).collect()}
    assert universal == {"10"}


def test_affinity_scores(lines):
    bulk = X.bulk_items(lines, FINE)
    staples = X.class_staples(lines.where("split = 'train'"), bulk, FINE)
    got = {r["visit_number"]: r["scores"] for r in X.class_affinity(lines, staples, FINE).collect()}
    from tripcast.functions.classes import CLASS_INDEX
    expect = {1: (3, 2, 1), 2: (0, 0, 0), 3: (2, 1, 1), 4: (0, 0, 0), 5: (0, 0, 0), 6: (1, 0, 1),
              7: (1, 0, 1), 8: (0, 0, 0)}
    for visit, (a3, a12, a999) in expect.items():
        s = got[visit]
        assert (s[CLASS_INDEX[3]], s[CLASS_INDEX[12]], s[CLASS_INDEX[999]]) == (a3, a12, a999), visit
        assert sum(s) == a3 + a12 + a999


def test_exclusive_net_units(lines):
    excl = X.exclusive_item_list(lines.where("split = 'train'"), FINE)
    got = {(r["visit_number"], r["item"]): r["net_units"]
           for r in X.exclusive_item_features(lines, excl, FINE).collect()}
    assert got == {(2, "30"): -1, (4, "40"): 1, (7, "40"): 2}


def test_visit_table_keeps_every_visit(lines):
    table = {r["visit_number"]: r for r in X.build_visit_table(lines).collect()}
    assert set(table) == set(range(1, 9))
    assert table[4]["department_lines"] == []
    assert [(d["department"], d["lines"]) for d in table[3]["department_lines"]] == [("DAIRY", 2), ("SHOES", 1)]
    assert (table[2]["purchase"], table[2]["refund"]) == (0, 1)
    assert table[7]["weekday_index"] == 7
