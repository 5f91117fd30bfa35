"""Laws that hold on any scan table."""

from pyspark.sql import functions as F

from tripcast.operators import aggregates as A
from tripcast.operators import lines as L
from tripcast.plans import _load, sampling, summaries


def test_quantity_laws(spark, sf001):
    q = L.line_quantities(_load.lines(spark, sf001))
    bad = q.where((F.col("purchase") - F.col("refund") != F.col("scan_count"))
                  | (F.col("purchase") + F.col("refund") != F.col("total"))
                  | ((F.col("purchase") > 0) & (F.col("refund") > 0)))
    assert bad.count() == 0


def test_one_row_per_visit_and_partitioning(spark, sf001):
    lines = _load.lines(spark, sf001)
    a = A.visit_totals(lines)
    b = A.visit_totals(lines.repartition(3, "line_id"))
    assert a.count() == a.select("split", "visit_number").distinct().count()
    assert sorted(a.collect()) == sorted(b.collect())


def test_fold_sizes_balanced(spark, sf001):
    folds = sampling.stratified_folds(spark, sf001)
    sizes = folds.groupBy("trip_type", "fold").count().groupBy("trip_type").agg(
        (F.max("count") - F.min("count")).alias("spread"))
    assert sizes.where("spread > 1").count() == 0


def test_oversample_and_undersample_sizes(spark, sf001):
    over = sampling.random_oversample(spark, sf001).groupBy("trip_type").count()
    assert over.select("count").distinct().count() == 1
    under = sampling.random_undersample(spark, sf001).groupBy("trip_type").count()
    assert under.select("count").distinct().count() == 1


def test_measures_match_totals(spark, sf001):
    m = summaries.visit_measures(spark, sf001)
    assert m.count() == _load.train_lines(spark, sf001).select("visit_number").distinct().count()


def test_approx_cardinalities_within_bounds(spark, sf01):
    from tripcast.plans import profiles
    approx = {(r["split"], r["column_name"]): r for r in profiles.approx_column_cardinalities(spark, sf01).collect()}
    exact = {(r["split"], r["column_name"]): r for r in profiles.column_cardinalities(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for key, r in approx.items():
        e = exact[key]["distinct_values"] - (1 if exact[key]["nulls"] > 0 else 0)
        assert abs(r["approx_distinct"] - e) <= (2 if e < 40 else 0.05 * e), key
