"""The research export links records without revealing whose they are."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from careflow.operators import deidentify

import duckdb_compare as compare

SECRET = b"made up for this test only"


def test_keyed_hash_is_the_standard_hmac(spark):
    rows = spark.createDataFrame([("a",), ("é中",), ("",), (None,)], "id string").select(
        "id", deidentify.keyed_hash(F.col("id"), SECRET).alias("key")).collect()
    for r in rows:
        assert r.key == (None if r.id is None else hmac.new(SECRET, r.id.encode(), hashlib.sha256).hexdigest())
    with pytest.raises(ValueError):
        deidentify.keyed_hash(F.col("id"), b"short")
