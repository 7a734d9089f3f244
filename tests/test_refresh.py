"""Refresh jobs: OMOP tables and feature store are stable on rerun."""

from __future__ import annotations

from careflow.plans import refresh_jobs
from careflow.sources.tables import read_table


def test_omop_refresh_rerun_gives_same_ids(spark, sf_small, scratch):
    enc, pat = read_table(spark, sf_small, "encounters"), read_table(spark, sf_small, "patients")
    first = {r.table_name: r.rows for r in refresh_jobs.omop_refresh(enc, pat, f"{scratch}/omop").collect()}
    ids1 = sorted(map(tuple, spark.read.parquet(f"{scratch}/omop/visit_occurrence").collect()), key=str)
    second = {r.table_name: r.rows for r in refresh_jobs.omop_refresh(enc.repartition(5), pat, f"{scratch}/omop")
              .collect()}
    ids2 = sorted(map(tuple, spark.read.parquet(f"{scratch}/omop/visit_occurrence").collect()), key=str)
    assert first == second and ids1 == ids2


def test_feature_store_second_run_changes_nothing(spark, odd_dir, scratch):
    enc, pat = read_table(spark, odd_dir, "encounters"), read_table(spark, odd_dir, "patients")
    a = sorted(map(tuple, refresh_jobs.feature_store_refresh(enc, pat, f"{scratch}/store").collect()))
    t1 = sorted(map(str, spark.read.parquet(f"{scratch}/store/enc_features/v1").collect()))
    b = sorted(map(tuple, refresh_jobs.feature_store_refresh(enc, pat, f"{scratch}/store").collect()))
    t2 = sorted(map(str, spark.read.parquet(f"{scratch}/store/enc_features/v2").collect()))
    assert a == b and t1 == t2
