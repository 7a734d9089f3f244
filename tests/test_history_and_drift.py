"""History features and feature drift on made-up rows and the stored tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from careflow.operators import drift, history
from careflow.plans import feature_jobs

import duckdb_compare as compare


def at(day: int, hour: int = 0, micros: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, 1, hour) + dt.timedelta(days=day - 1, microseconds=micros)


def test_drift_is_the_largest_distance_between_distributions(spark):
    rows = [(at(1), float(x)) for x in (1, 2, 3, 4)] + [(at(1), None), (None, 9.0)]
    rows += [(at(40), float(x)) for x in (2, 2, 5)] + [(at(41), None), (at(70), None), (at(100), 2.5)]
    frame = spark.createDataFrame(rows, "start timestamp, x double").withColumn("y", F.col("x") * 3)
    found = {(r.month.month, r.feature): (r.rows, r.missing, r.drift)
             for r in drift.feature_drift(frame, ["x", "y"], F.lit(at(32))).collect()}
    for name in ("x", "y"):
        # February: 2/3 are at most 3 against 3/4, none is below 2 against 1/4, 2/3 are at most 4 against all.
        assert found[2, name] == (4, 0.25, pytest.approx(1 / 3))
        assert found[3, name] == (1, 1.0, None)
        assert found[4, name] == (1, 0.0, pytest.approx(0.5))
    assert len(found) == 6


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def table_dir(request, odd_dir, sf_small):
    return odd_dir if request.param == "odd" else sf_small


def test_stored_history_matches_duckdb_sql(spark, table_dir, scratch):
    out = os.path.join(scratch, "out")
    found = feature_jobs.encounter_history_features(spark, table_dir, out)
    compare.assert_same(found, compare.duck(table_dir), history.HISTORY_FEATURES_SQL)
    assert spark.read.parquet(f"{out}/rejected").count() > 0


def test_stored_drift_matches_duckdb_sql(spark, table_dir):
    compare.assert_same(feature_jobs.feature_drift_report(spark, table_dir), compare.duck(table_dir),
                        feature_jobs.FEATURE_DRIFT_SQL)
