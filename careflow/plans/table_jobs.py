"""Jobs that read the stored clinical tables of a folder and run one report.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame. They are the
named entry points a scheduler or notebook calls; the operators they compose
live in ``careflow.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators import datasets, features, labels, monitor, omop, visits
from careflow.schemas import CHILD_TABLES
from careflow.sources.tables import read_table


def _enc(spark, base_dir):
    return read_table(spark, base_dir, "encounters")


def _pat(spark, base_dir):
    return read_table(spark, base_dir, "patients")


def cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    enc = _enc(spark, base_dir)
    return labels.censored_cohort(labels.readmission_label(enc), enc)


# Labels and cohort reports
def readmission_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.readmission_label(_enc(spark, base_dir))


def readmission_label_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.readmission_label(_enc(spark, base_dir), direction="forward")


def censored_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort(spark, base_dir)


def monthly_readmission_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.monthly_readmission_rate(cohort(spark, base_dir))


def readmission_rate_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.readmission_rate_by_group(cohort(spark, base_dir), _pat(spark, base_dir))


def monthly_encounter_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.monthly_encounter_volume(_enc(spark, base_dir))


def train_val_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.train_val_test_split(cohort(spark, base_dir), key="id", seed=42)


def recent_validation_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.recent_validation_set(cohort(spark, base_dir), n=1000)


# Visit roll-up
def stay_boundary_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.stay_boundary_events(_enc(spark, base_dir))


def stay_running_ordinals(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.stay_running_ordinals(visits.stay_boundary_events(_enc(spark, base_dir)))


def stay_episode_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.stay_episode_ends(_enc(spark, base_dir))


def stay_end_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.stay_end_assignment(_enc(spark, base_dir))


def inpatient_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.inpatient_visits(_enc(spark, base_dir))


def inpatient_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.inpatient_episodes(_enc(spark, base_dir))


def inpatient_readmission(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.inpatient_readmission(_enc(spark, base_dir))


def emergency_same_start_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.emergency_same_start_pairs(_enc(spark, base_dir))


def emergency_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.emergency_visits(_enc(spark, base_dir))


def outpatient_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.outpatient_distinct(_enc(spark, base_dir))


def outpatient_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.outpatient_visits(_enc(spark, base_dir))


def all_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.all_visits(_enc(spark, base_dir))


def encounter_visit_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    enc = _enc(spark, base_dir)
    return visits.encounter_visit_candidates(enc, visits.all_visits(enc))


def final_visit_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    enc = _enc(spark, base_dir)
    return visits.visit_of_encounters(enc, visits.all_visits(enc))


# OMOP
def omop_person(spark: SparkSession, base_dir: str) -> DataFrame:
    return omop.omop_person(_pat(spark, base_dir))


def omop_observation_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return omop.omop_observation_period(omop.omop_person(_pat(spark, base_dir)), _enc(spark, base_dir))


def observation_periods_with_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return omop.observation_periods_with_gaps(omop.omop_person(_pat(spark, base_dir)), _enc(spark, base_dir))


def omop_visit_occurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    enc = _enc(spark, base_dir)
    all_v = visits.all_visits(enc)
    final = visits.visit_of_encounters(enc, all_v)
    return omop.omop_visit_occurrence(all_v, final, omop.omop_person(_pat(spark, base_dir)))


def visit_concept_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return omop.visit_concept_monthly_counts(omop_visit_occurrence(spark, base_dir))


# Features
def one_hot_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients with their categorical columns replaced by observed-value dummies."""
    pat = _pat(spark, base_dir)
    return features.one_hot(pat, ["marital", "race", "ethnicity", "gender"])


def patient_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.patient_features(_pat(spark, base_dir))


def encounter_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.encounter_features(_enc(spark, base_dir))


def age_at_encounter(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.age_at_encounter(_enc(spark, base_dir), _pat(spark, base_dir))


def training_set_assembly(spark: SparkSession, base_dir: str) -> DataFrame:
    enc, pat = _enc(spark, base_dir), _pat(spark, base_dir)
    return datasets.training_set_assembly(cohort(spark, base_dir), enc, pat)


# Monitoring and data quality
def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.logged_prediction_auc(cohort(spark, base_dir),
                                         read_table(spark, base_dir, "readmission_predictions"))


def monthly_auc_by_model_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.monthly_auc_by_model_version(cohort(spark, base_dir),
                                                read_table(spark, base_dir, "readmission_predictions"))


def accuracy_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = monitor.scored_pairs(cohort(spark, base_dir), read_table(spark, base_dir, "readmission_predictions"))
    pf = features.validate_keys(features.patient_features(_pat(spark, base_dir)), ["id"])[0]
    pf = pf.select(F.col("id").alias("__pid"), "gender_f", "race_white")
    grouped = pairs.join(pf, pairs["patient"] == pf["__pid"], "left")
    return monitor.accuracy_by_group(grouped, ["gender_f", "race_white"])


def monthly_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.monthly_accuracy(cohort(spark, base_dir), read_table(spark, base_dir, "readmission_predictions"))


def model_monitoring_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.model_monitoring_report(monthly_encounter_volume(spark, base_dir),
                                           monthly_accuracy(spark, base_dir))


def best_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.best_trial(read_table(spark, base_dir, "trial_runs"))


def child_orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    children = {t: read_table(spark, base_dir, t) for t in CHILD_TABLES}
    return monitor.child_orphan_rows(_enc(spark, base_dir), children)


def threshold_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor.threshold_profile(_enc(spark, base_dir), "total_claim_cost", [1000.0, 10000.0])
