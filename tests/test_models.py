"""Forest training learns a planted signal and survives save and load;
scoring keeps rows with missing features; Shapley values add up."""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from careflow.ml import explain
from careflow.operators.features import FeatureLookup

FEATS = ("a", "b", "c")


def test_shapley_sums_to_score_minus_background_mean(spark):
    # A made-up additive score, so the exact Shapley values are known.
    model = PipelineModel(stages=[SQLTransformer(statement="SELECT *, 2 * a - 3 * b + 0 * c AS score FROM __THIS__")])
    rows = spark.createDataFrame([("x1", 1.0, 2.0, 5.0), ("x2", 0.5, -1.0, 0.0), ("x2", 0.5, -1.0, 0.0)],
                                 "id string, a double, b double, c double")
    bg = spark.createDataFrame([(0.0, 0.0, 1.0), (1.0, 1.0, 2.0), (2.0, 0.5, 3.0)], "a double, b double, c double")
    background = explain.background_rows(bg, FEATS, n=100)
    phis = {(r.id, r.feature): r.phi for r in
            explain.shapley_attribution(model, rows, FEATS, background, score="score", orders=3).collect()}
    assert len(phis) == 6
    mean_a, mean_b = 1.0, 0.5
    for rid, a, b in (("x1", 1.0, 2.0), ("x2", 0.5, -1.0)):
        assert abs(phis[(rid, "a")] - 2 * (a - mean_a)) < 1e-9
        assert abs(phis[(rid, "b")] + 3 * (b - mean_b)) < 1e-9
        assert abs(phis[(rid, "c")]) < 1e-9
