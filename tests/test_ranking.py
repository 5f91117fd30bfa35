import numpy as np
import pytest
from tripcast.operators.profile import exact_quantiles


def test_quantiles_of_values_with_ties_nulls_and_outliers(spark):
    groups = {"few": [3.0], "pair": [1.0, None, 2.0], "none": [None], "ties": [5.0] * 700 + [-1e12, 7.5, 1e12] * 99,
              "spread": [float(i * i % 977) for i in range(2500)]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "kind string, v double")
    shares = {"least": 0.0, "q1": 0.25, "q2": 0.5, "late": 0.987, "most": 1.0}
    out = {r["kind"]: [r[name] for name in shares] for r in exact_quantiles(rows, ["kind"], "v", shares).collect()}
    assert out == {g: pytest.approx(np.quantile([v for v in vs if v is not None], list(shares.values())).tolist())
                   for g, vs in groups.items() if g != "none"}
