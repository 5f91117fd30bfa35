"""What a task holds and what is shuffled follow from the plan, so that larger exports need more tasks, not larger ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripcast.operators import features as X
from tripcast.sources import scans


@pytest.fixture
def lines(spark):
    """Made-up lines of 100 visits."""
    n = F.col("id")
    return spark.range(1000).select(
        F.when(n % 2 == 0, "train").otherwise("test").alias("split"), n.alias("line_id"), (n % 100).alias("visit_number"),
        F.when(n % 2 == 0, F.when(n % 4 == 0, 3).otherwise(12)).alias("trip_type"), F.lit(1).alias("scan_count"),
        (n % 7).cast("int").alias("fineline_number"), (n % 5).cast("string").alias("company_code"))


@pytest.fixture
def hints_only(spark):
    """Without sizes to go by, only tables that are marked for it are broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, old)


@pytest.mark.parametrize("by_visit", [True, False])
def test_more_lines_mean_more_partitions(lines, monkeypatch, by_visit):
    monkeypatch.setattr(scans, "LINES_PER_PART", 50)
    twice = lines.unionByName(lines)
    kept = scans.distinct_lines(twice, by_visit=by_visit)
    assert kept.rdd.getNumPartitions() == 40
    assert sorted(kept.collect()) == sorted(lines.collect())


FIELDS = {"fineline_number": "fineline_number", "company_code": "company_code"}
BLOCKS = {
    "affinity": lambda d: X.class_affinity_job(d, FIELDS).where("scores is not null"),
    "exclusive": lambda d: X.exclusive_item_features(d, X.exclusive_item_list(d.where("split = 'train'"), FIELDS), FIELDS),
    "rates": lambda d: X.fineline_class_rates(d, X.fineline_rates(d.where("split = 'train'"))),
    "companies": lambda d: X.dominant_company_features(d, X.dominant_companies(d.where("split = 'train'"))),
}


@pytest.mark.parametrize("block", BLOCKS)
def test_lines_stay_with_their_visit(lines, hints_only, block):
    plan = BLOCKS[block](lines.repartition("split", "visit_number"))._jdf.queryExecution().executedPlan().toString()
    joined = [line for line in plan.splitlines() if "Join" in line and "LeftAnti" not in line]
    assert joined and all("BroadcastHashJoin" in line for line in joined)
