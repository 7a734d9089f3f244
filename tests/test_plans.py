"""Physical plans: no Python in the hot path, no whole-table single task,
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from careflow.operators import visits
from careflow.plans import table_jobs
from careflow.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")

JOBS = ["readmission_label", "readmission_label_forward", "monthly_readmission_rate", "readmission_rate_by_group",
        "stay_running_ordinals", "stay_end_assignment", "inpatient_visits", "all_visits",
        "encounter_visit_candidates", "final_visit_ids", "omop_person", "omop_observation_period",
        "omop_visit_occurrence", "training_set_assembly", "roc_auc", "accuracy_by_group", "child_orphan_rows"]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_and_no_whole_table_single_task(spark, sf_small, name):
    plan = executed_plan(getattr(table_jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    for match in re.finditer(r"Exchange SinglePartition", plan):
        # A single task may only see one row per partition: partial aggregates
        # of a global aggregate, or the offsets of the distributed numbering.
        tail = plan[match.start():match.start() + 400]
        assert "functions=[partial_" in tail or "__part" in tail, tail


def test_label_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    plan = executed_plan(table_jobs.readmission_label(spark, sf_small))
    assert "PushedFilters: [IsNotNull(patient), IsNotNull(start)]" in plan
    assert "ReadSchema: struct<id:string,start:timestamp,stop:timestamp,patient:string>" in plan


def test_episode_ends_follow_the_running_ordinal_law(spark, sf_mid):
    enc = read_table(spark, sf_mid, "encounters")
    events = visits.stay_running_ordinals(visits.stay_boundary_events(enc))
    closed = (events.filter((F.col("event_type") == 1) & (F.col("start_ordinal") * 2 == F.col("overall_ord")))
              .select("patient", F.date_sub(F.to_date(F.col("event_date")), 1).alias("end")).distinct())
    ends = visits.stay_episode_ends(enc).select("patient", F.col("episode_end_date").alias("end"))
    assert sorted(map(tuple, closed.collect())) == sorted(map(tuple, ends.collect()))


def test_visit_ids_are_dense(spark, sf_mid):
    av = table_jobs.all_visits(spark, sf_mid)
    stats = av.agg(F.count("*").alias("n"), F.countDistinct("visit_occurrence_id").alias("d"),
                   F.min("visit_occurrence_id").alias("lo"), F.max("visit_occurrence_id").alias("hi")).first()
    assert stats.n == stats.d == stats.hi and stats.lo == 1
