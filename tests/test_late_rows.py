"""Late child rows, and landings that stop during a write, on made-up rows and the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from careflow.operators import late_rows

import duckdb_compare as compare


def test_deliveries_are_matched_once_and_kept(spark):
    delivered = spark.createDataFrame([("e1", dt.datetime(2020, 2, 1)), ("e2", dt.datetime(2020, 2, 1)),
                                       ("e2", dt.datetime(2020, 3, 1))], "encounter string, delivered_at timestamp")
    landed, enc = spark.createDataFrame([("e1",)], "encounter string"), spark.createDataFrame([("e1",), ("e2",)], "id string")
    ordinary, late = late_rows.split_deliveries(delivered, landed, enc)
    assert [(r.encounter, r.delivered_at.month) for r in ordinary.collect()] == [("e2", 2)]
    assert sorted((r.encounter, r.delivered_at.month) for r in late.collect()) == [("e1", 2), ("e2", 3)]
    for part in (ordinary, late):  # neither reads the landed rows or the encounters again
        assert "Join" not in part._jdf.queryExecution().toString()
