"""OMOP event tables, eras, incidence rates and visit choice on made-up rows and the stored tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from careflow.operators import omop_events, visits
from careflow.plans import omop_jobs
from careflow.sources.tables import read_table

import duckdb_compare as compare


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, 1, hour) + dt.timedelta(days=day - 1)


def date(day: int) -> dt.date:
    return at(day).date()


@pytest.fixture(scope="module")
def person(spark):
    return spark.createDataFrame([(1, "p"), (2, "p"), (3, "q")], "person_id long, person_source_value string")


def test_eras_join_occurrences_within_thirty_days(spark):
    spans = [(1, 3), (3, 4), (34, 35), (66, None), (200, 190), (200, 200), (210, 260), (215, 220)]
    events = spark.createDataFrame(
        [("condition_occurrence", 1, "a", at(s, 9), at(e) if e else None) for s, e in spans]
        + [("drug_exposure", 1, "a", at(1), at(2)), ("measurement", 1, "a", at(1), at(2)),
           ("drug_exposure", 1, None, at(1), at(2)), ("drug_exposure", 1, "b", None, at(2))],
        "omop_table string, person_id long, source_value string, start_datetime timestamp, end_datetime timestamp")
    found = sorted(map(tuple, omop_events.eras(events).collect()))
    assert found == [
        # Day 34 is 30 days after day 4; day 66 is 31 days after day 35.
        ("condition_era", 1, "a", date(1), date(35), 3, 29),
        ("condition_era", 1, "a", date(66), date(67), 1, 0),
        ("condition_era", 1, "a", date(200), date(260), 4, 8),
        ("drug_era", 1, "a", date(1), date(2), 1, 0)]


def test_incidence_counts_days_at_risk(spark):
    periods = spark.createDataFrame(
        [(1, dt.datetime(2019, 12, 31, 8), dt.datetime(2020, 1, 10)), (2, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 4)),
         (3, dt.datetime(2020, 1, 1), None), (4, dt.datetime(2020, 1, 9), dt.datetime(2020, 1, 1))],
        "person_id long, start_date timestamp, end_date timestamp")
    conditions = spark.createDataFrame(
        [(1, "a", at(3)), (1, "a", at(5)), (2, "b", dt.datetime(2019, 1, 1)), (3, "c", at(1)), (1, None, at(1)), (2, "d", None)],
        "person_id long, source_value string, start_datetime timestamp")
    found = {(r.source_value, r.year): (r.cases, r.person_days, r.incidence)
             for r in omop_events.incidence_rates(conditions, periods).collect()}
    assert found == {
        ("a", 2019): (0, 1, 0.0), ("a", 2020): (1, 3 + 4, 1000 * 365.25 / 7),
        ("b", 2019): (0, 1, 0.0), ("b", 2020): (0, 10, 0.0),
        ("c", 2019): (0, 1, 0.0), ("c", 2020): (0, 14, 0.0)}
    assert omop_events.incidence_rates(conditions, periods.limit(0)).count() == 0


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def table_dir(request, odd_dir, sf_small):
    return odd_dir if request.param == "odd" else sf_small


def test_visits_chosen_without_candidates_are_the_same(spark, table_dir):
    enc = read_table(spark, table_dir, "encounters")
    all_visits = visits.all_visits(enc).cache()
    want = visits.final_visit_ids(visits.encounter_visit_candidates(enc, all_visits))
    found = visits.visit_of_encounters(enc, all_visits)
    assert compare.rows_of(found) == compare.rows_of(want)


@pytest.mark.parametrize("job, sql", [
    (omop_jobs.omop_clinical_events, omop_events.CLINICAL_EVENTS_SQL), (omop_jobs.omop_eras, omop_events.ERAS_SQL),
    (omop_jobs.omop_incidence_rates, omop_events.INCIDENCE_RATES_SQL)])
def test_stored_tables_match_duckdb_sql(spark, table_dir, job, sql):
    compare.assert_same(job(spark, table_dir), compare.duck(table_dir), sql)


def test_visit_choice_compares_no_whole_encounters(spark):
    enc = spark.createDataFrame(
        [("e1", "p", "emergency", dt.datetime(2020, 1, 1, 8), dt.datetime(2020, 1, 1, 9))] * 2
        + [("e2", "p", "hospice", dt.datetime(2020, 1, 1, 8), dt.datetime(2020, 1, 1, 9))],
        "id string, patient string, encounterclass string, start timestamp, stop timestamp")
    visit = spark.createDataFrame([(7, "e1", "p", "emergency", dt.datetime(2020, 1, 1, 8), dt.datetime(2020, 1, 1, 9))],
                                  "visit_occurrence_id long, encounter_id string, patient string, encounterclass string, "
                                  "visit_start_date timestamp, visit_end_date timestamp")
    found = visits.visit_of_encounters(enc, visit)
    assert sorted(map(tuple, found.collect())) == [("e1", 7), ("e2", None)]
    # Repeats meet in the last grouping by id, so they need no shuffle of their own.
    assert "Deduplicate" not in found._jdf.queryExecution().analyzed().toString()
