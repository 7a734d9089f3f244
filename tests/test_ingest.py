"""Landing is idempotent, stepwise loads equal a catch-up load, CSV round trips exactly."""

from __future__ import annotations

import datetime as dt
from careflow.sources.csv import csv_typed_read


def test_csv_header_must_match_declared_columns(spark, scratch):
    import pytest
    row = [("2020-01-01", None, "p", "e", "1", "x")]
    good = spark.createDataFrame(row, "start string, stop string, patient string, encounter string, code string, "
                                      "description string")
    good.write.option("header", True).csv(f"{scratch}/good")
    assert csv_typed_read(spark, f"{scratch}/good", "conditions").count() == 1
    bad = good.withColumnRenamed("description", "descr")
    bad.write.option("header", True).csv(f"{scratch}/bad")
    with pytest.raises(Exception, match="(?i)header|schema"):
        csv_typed_read(spark, f"{scratch}/bad", "conditions").collect()
