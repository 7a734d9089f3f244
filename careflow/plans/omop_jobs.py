"""Jobs that build the OMOP event tables and report on them.

Each takes a session and the folder of stored tables. Tables are written under
the session's shared folder unless ``out_root`` names another place; a rerun
with the same place replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careflow.operators import omop, omop_events, omop_reports, visits
from careflow.schemas import CHILD_TABLES
from careflow.session import materialize, work_path
from careflow.sources.tables import read_table

_DRUG_AND_DIAGNOSIS_SOURCES = ("conditions", "medications", "immunizations")


def omop_clinical_events(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write condition_occurrence, procedure_occurrence, drug_exposure,
    measurement and observation, and return their rows tagged by table."""
    enc = read_table(spark, base_dir, "encounters")
    person = omop.omop_person(read_table(spark, base_dir, "patients"))
    final_ids = visits.visit_of_encounters(enc, visits.all_visits(enc))
    events = omop_events.clinical_events({t: read_table(spark, base_dir, t) for t in CHILD_TABLES}, person, final_ids)
    return omop_events.write_tables(events, "omop_table", omop_events.EVENT_TABLES,
                                    out_root or work_path(spark, "omop-events"))


def omop_eras(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write condition_era and drug_era, and return their rows tagged by table."""
    person = omop.omop_person(read_table(spark, base_dir, "patients"))
    sources = {t: read_table(spark, base_dir, t) for t in _DRUG_AND_DIAGNOSIS_SOURCES}
    events = omop_events.with_persons(omop_events.source_events(sources), person)
    return omop_events.write_tables(omop_events.eras(events), "era_table", tuple(omop_events.ERA_TABLES.values()),
                                    out_root or work_path(spark, "omop-eras"))


def omop_incidence_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cases of every diagnosis per calendar year and 1,000 person-years at risk."""
    person = omop.omop_person(read_table(spark, base_dir, "patients"))
    periods = materialize(omop.omop_observation_period(person, read_table(spark, base_dir, "encounters")))
    conditions = omop_events.with_persons(
        omop_events.source_events({"conditions": read_table(spark, base_dir, "conditions")}), person)
    return omop_events.incidence_rates(conditions, periods)


def omop_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many records of each OMOP table are implausible in time or lack a visit."""
    enc, pat = read_table(spark, base_dir, "encounters"), read_table(spark, base_dir, "patients")
    person, all_visits = omop.omop_person(pat), visits.all_visits(enc)
    final_ids = materialize(visits.visit_of_encounters(enc, all_visits))
    events = omop_events.clinical_events({t: read_table(spark, base_dir, t) for t in CHILD_TABLES}, person, final_ids)
    return omop_reports.quality_report(omop.omop_visit_occurrence(all_visits, final_ids, person), events, person,
                                       omop.omop_observation_period(person, enc), pat)


def drug_safety_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnoses that appear more often in the month after people start a drug than in the month before."""
    person = omop.omop_person(read_table(spark, base_dir, "patients"))
    sources = {t: read_table(spark, base_dir, t) for t in _DRUG_AND_DIAGNOSIS_SOURCES}
    events = omop_events.with_persons(omop_events.source_events(sources), person)
    return omop_reports.drug_safety_signals(
        events, omop.omop_observation_period(person, read_table(spark, base_dir, "encounters")))
