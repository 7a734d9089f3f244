"""Treatment pathways and return curves on made-up rows and the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from careflow.operators import outcomes
from careflow.plans import research_jobs

import duckdb_compare as compare


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, 1, hour) + dt.timedelta(days=day - 1)


@pytest.mark.parametrize("job, sql", [
    (research_jobs.treatment_pathways, outcomes.TREATMENT_PATHWAYS_SQL),
    (research_jobs.time_to_readmission, outcomes.TIME_TO_READMISSION_SQL)])
def test_stored_tables_match_sql(spark, odd_dir, sf_small, job, sql):
    for folder in (odd_dir, sf_small):
        compare.assert_same(job(spark, folder), compare.duck(folder), sql)
