"""Dummies, key validation, merges and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from careflow.operators import features


def test_one_hot_observed_values(spark):
    df = spark.createDataFrame([("a", "F"), ("b", "f"), ("c", None)], "id string, gender string")
    out = features.one_hot(df, ["gender"])
    assert out.columns == ["id", "gender_f", "gender_f_2"]
    assert {r.id: (r.gender_f, r.gender_f_2) for r in out.collect()} == {"a": (1, 0), "b": (0, 1), "c": (0, 0)}


def test_key_validation_rejects_null_and_conflicts(spark):
    df = spark.createDataFrame([("k1", 1.0), ("k1", 1.0), ("k2", 1.0), ("k2", 2.0), (None, 3.0), ("k3", None)],
                               "k string, v double")
    acc, rej = features.validate_keys(df, ["k"])
    assert sorted(((r.k, r.v) for r in acc.collect()), key=lambda t: t[0]) == [("k1", 1.0), ("k3", None)]
    got = sorted(((r.k, r.v, r.reason) for r in rej.collect()), key=lambda t: (t[0] or "", t[1]))
    assert got == [(None, 3.0, "null_key"), ("k2", 1.0, "duplicate_key"), ("k2", 2.0, "duplicate_key")]


def test_upsert_is_idempotent_and_writes_elsewhere(spark, scratch):
    cur = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    upd = spark.createDataFrame([("b", 20.0), ("c", 30.0)], "k string, v double")
    merged = features.feature_upsert(cur, upd, ["k"])
    assert sorted(map(tuple, merged.collect())) == [("a", 1.0), ("b", 20.0), ("c", 30.0)]
    again = features.feature_upsert(merged, upd, ["k"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    cur.write.parquet(f"{scratch}/v1")
    import pytest
    with pytest.raises(ValueError):
        features.write_upsert(spark, f"{scratch}/v1", upd, ["k"], f"{scratch}/v1")
    out = features.write_upsert(spark, f"{scratch}/v1", upd, ["k"], f"{scratch}/v2")
    assert out.count() == 3


def test_missing_lookup_key_keeps_row(spark):
    spine = spark.createDataFrame([("e1", "p1", 1), ("e2", "p9", 0)], "id string, patient string, readmit_30d int")
    pat = spark.createDataFrame([("p1", 5.0)], "id string, income double")
    lk = [features.FeatureLookup("pat", "id", "patient", ("income",))]
    out = features.training_set(spine, lk, {"pat": pat}, label="readmit_30d")
    assert sorted(map(tuple, out.collect())) == [("e1", 1, 5.0), ("e2", 0, None)]


def test_one_hot_encodes_a_column_of_many_values(spark):
    from careflow.operators.features import one_hot
    encoded = one_hot(spark.range(1200).selectExpr("id", "concat('v', id) AS c"), ["c"])
    assert len(encoded.columns) == 1201 and encoded.filter("id = 1100").first()["c_v1100"] == 1
