"""OMOP record quality and drug safety screening on made-up rows and the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from careflow.operators import omop_reports
from careflow.plans import omop_jobs

import duckdb_compare as compare

EVENTS = "omop_table string, person_id long, visit_occurrence_id long, start_datetime timestamp, end_datetime timestamp"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, 1, hour) + dt.timedelta(days=day - 1)


def periods(spark, *spans):
    return spark.createDataFrame([(p, at(a) if a else None, at(b) if b else None) for p, a, b in spans],
                                 "person_id long, start_date timestamp, end_date timestamp")


def test_signals_compare_the_month_after_a_drug_with_the_month_before(spark):
    drug, diagnosis = "drug_exposure", "condition_occurrence"
    rows = [(drug, 1, "d", 100), (drug, 1, "d", 150), (diagnosis, 1, "after", 130), (diagnosis, 1, "before", 70),
            (diagnosis, 1, "same day", 100), (diagnosis, 1, "late", 131), (diagnosis, 1, "early", 69),
            (diagnosis, 1, "again", 20), (diagnosis, 1, "again", 110),
            (drug, 2, "d", 100), (diagnosis, 2, "after", 99), (diagnosis, 2, "after", 99),
            (drug, 3, "d", 100), (diagnosis, 3, "after", 101),  # observed a day too short
            (drug, 4, "d", 100), (diagnosis, 4, "after", 101)]  # the end of observation is unknown
    events = spark.createDataFrame([(t, p, c, at(d, 5)) for t, p, c, d in rows],
                                   "omop_table string, person_id long, source_value string, start_datetime timestamp")
    observed = periods(spark, (1, 70, 130), (2, 1, 400), (3, 70, 129), (4, 1, None))
    found = {(r.drug, r.diagnosis): (r.exposed, r.cases_before, r.cases_after, r.ratio)
             for r in omop_reports.drug_safety_signals(events, observed).collect()}
    assert found == {("d", "after"): (2, 1, 1, 1.0), ("d", "before"): (2, 1, 0, 0.0)}


@pytest.mark.parametrize("job, sql", [
    (omop_jobs.omop_quality_report, omop_reports.QUALITY_REPORT_SQL),
    (omop_jobs.drug_safety_signals, omop_reports.DRUG_SAFETY_SIGNALS_SQL)])
def test_stored_tables_match_sql(spark, odd_dir, job, sql):
    compare.assert_same(job(spark, odd_dir), compare.duck(odd_dir), sql)
