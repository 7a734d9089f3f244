"""Reports, OMOP persons and features on a few hand-written rows with odd ones among them."""

from __future__ import annotations

import datetime as dt

import pytest

from careflow.operators import features, labels

JAN, FEB = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)


def at(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2020, month, day, hour)


def rows_of(df) -> set:
    return set(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def cohort(spark):
    return spark.createDataFrame([
        ("e1", "p1", at(1, 5), at(1, 6), 1), ("e2", "p1", at(1, 31, 23), at(2, 1), 0), ("e3", "p2", at(2, 1), at(2, 3), 1),
        ("e4", "gone", at(2, 2), at(2, 3), 0), ("e5", None, at(2, 9), None, 0)],
        "id string, patient string, start timestamp, stop timestamp, readmit_30d int")


@pytest.fixture(scope="module")
def predictions(spark):
    """e1 is predicted twice, e3 without a value, and "other" is in no cohort."""
    return spark.createDataFrame([("e1", 1, "a"), ("e1", 0, "b"), ("e2", 0, "a"), ("e3", None, "a"), ("other", 1, "a")],
                                 "id string, prediction int, model_version string")


@pytest.fixture(scope="module")
def patients(spark):
    return spark.createDataFrame([
        ("p1", dt.date(1990, 1, 5), "F", "white", "nonhispanic"), ("p1", dt.date(1990, 1, 5), "F", "white", "nonhispanic"),
        ("p2", dt.date(2000, 2, 1), "m", "Hispanic", None), ("p3", dt.date(1980, 3, 4), None, "white", None)],
        "id string, birthdate date, gender string, race string, ethnicity string")


def test_rates_by_group_keep_encounters_of_unknown_patients(cohort, patients):
    assert rows_of(labels.readmission_rate_by_group(cohort, patients)) == {
        ("F", "white", 2, 1, 0.5), ("m", "Hispanic", 1, 1, 1.0), (None, None, 2, 0, 0.0)}


def test_age_counts_days_to_the_start_date(cohort, patients):
    ages = {r.encounter_id: r.age_at_encounter for r in features.age_at_encounter(cohort, patients).collect()}
    days = {"e1": (dt.date(2020, 1, 5) - dt.date(1990, 1, 5)).days, "e2": (dt.date(2020, 1, 31) - dt.date(1990, 1, 5)).days,
            "e3": (dt.date(2020, 2, 1) - dt.date(2000, 2, 1)).days}
    assert ages == {e: n / 365.25 for e, n in days.items()}
