"""Physical plans of the relational jobs: no Python in the hot path, pruned scans, bounded joins."""

import pytest

from tripcast.plans import features, summaries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(summaries.visit_totals(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,visit_number:bigint,scan_count:int>" in plan


def test_affinity_join_count_does_not_grow_with_classes(spark, sf001):
    plan = _plan(features.class_affinity_features(spark, sf001))
    assert plan.count("Join") <= 8


def test_training_table_is_worked_out_once(spark, sf001):
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    plan = _plan(features.training_table(spark, sf001))
    assert "Exchange" not in plan and "Join" not in plan
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept
