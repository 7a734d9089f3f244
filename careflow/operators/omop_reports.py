"""Reports on finished OMOP tables: record quality and drug safety screening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.time import utc_date
from careflow.operators.omop import _PERSON, _VISIT_OCCURRENCE
from careflow.operators.omop_events import ERA_TABLES, EVENT_TABLES, _events_sql
from careflow.schemas import CHILD_TABLES

PERSON_CHECKS = ("end_before_start", "before_birth", "after_death", "outside_observation")
VISIT_CHECKS = ("outside_visit", "no_visit")


def quality_report(visit_occurrence: DataFrame, events: DataFrame, person: DataFrame, periods: DataFrame,
                   pat: DataFrame) -> DataFrame:
    """Records judged and failed per OMOP table and check.

    ``events`` holds the rows of the five event tables, tagged by
    ``omop_table``; ``pat`` the source patients, whose latest death date counts.
    A check judges only rows that have all the values it compares; ``no_visit``
    judges every row. Every table and check appears, also without rows.

    Records with equal persons, visits and days are counted before they meet
    their person and visit, so a busy person brings few rows to those joins.
    """
    key = ["omop_table", "person_id", "visit_occurrence_id"]
    visits = visit_occurrence.select(F.lit("visit_occurrence").alias("omop_table"), "person_id", "visit_occurrence_id",
                                     utc_date("visit_start_datetime").alias("first"),
                                     utc_date("visit_end_datetime").alias("last"))
    records = events.select(*key, utc_date("start_datetime").alias("first"), utc_date("end_datetime").alias("last")) \
        .unionByName(visits).groupBy(*key, "first", "last").agg(F.count(F.lit(1)).alias("n"))
    deaths = pat.filter("id IS NOT NULL").groupBy(F.col("id").alias("person_source_value")).agg(
        F.max("deathdate").alias("death"))
    observed = periods.select("person_id", utc_date("start_date").alias("from"), utc_date("end_date").alias("to"))
    people = person.select("person_id", "person_source_value", utc_date("birth_datetime").alias("birth")).join(
        deaths, "person_source_value", "left").join(observed, "person_id", "left").drop("person_source_value")
    stays = visits.select("person_id", "visit_occurrence_id", F.col("first").alias("opened"), F.col("last").alias("closed"))
    rows = records.join(people, "person_id", "left").join(stays, ["person_id", "visit_occurrence_id"], "left")

    first, is_event = F.col("first"), F.col("omop_table") != "visit_occurrence"
    outside = lambda low, high: F.when(F.col(low).isNotNull() & F.col(high).isNotNull(),
                                       (first < F.col(low)) | (first > F.col(high)))
    fails = {  # NULL: not judged
        "end_before_start": F.col("last") < first, "before_birth": first < F.col("birth"),
        "after_death": first > F.col("death"), "outside_observation": outside("from", "to"),
        "outside_visit": F.when(is_event, outside("opened", "closed")),
        "no_visit": F.when(is_event, F.col("visit_occurrence_id").isNull())}
    counts = rows.groupBy("omop_table").agg(*[
        F.struct(F.sum(F.when(failed.isNotNull(), F.col("n"))).alias("judged"),
                 F.sum(F.when(failed, F.col("n"))).alias("failed")).alias(check) for check, failed in fails.items()])
    found = counts.select("omop_table", F.inline(F.array(*[
        F.struct(F.lit(check).alias("check"), F.col(check)["judged"].alias("judged"), F.col(check)["failed"].alias("failed"))
        for check in fails])))
    wanted = [("visit_occurrence", check) for check in PERSON_CHECKS] + [
        (table, check) for table in EVENT_TABLES for check in PERSON_CHECKS + VISIT_CHECKS]
    grid = person.sparkSession.createDataFrame(wanted, "omop_table string, check string")
    none = F.lit(0).cast("long")
    return grid.join(found, ["omop_table", "check"], "left").select(
        "omop_table", "check", F.coalesce("judged", none).alias("judged"), F.coalesce("failed", none).alias("failed")) \
        .withColumn("share", F.when(F.col("judged") > 0, F.col("failed") / F.col("judged")))


def drug_safety_signals(events: DataFrame, periods: DataFrame, days: int = 30) -> DataFrame:
    """Diagnoses first made shortly before and shortly after people start a drug.

    ``events`` are rows of ``condition_occurrence`` and ``drug_exposure``. A
    person's first era of a code starts with the first occurrence, so the
    eras themselves aren't needed. Exposed are those whose observation period
    holds all days from ``days`` before to ``days`` after their start of the
    drug. Diagnoses on the very day of the start count for neither side.

    Starts and diagnoses meet by person and stretch of days, so that only those
    close in time are ever paired.
    """
    table = F.create_map(*[F.lit(x) for pair in ERA_TABLES.items() for x in pair])
    firsts = (events.filter(F.col("omop_table").isin(list(ERA_TABLES)) & F.col("source_value").isNotNull()
                            & F.col("start_datetime").isNotNull())
              .groupBy(table[F.col("omop_table")].alias("era_table"), "person_id", "source_value")
              .agg(F.min(F.unix_date(utc_date("start_datetime"))).alias("day")))
    observed = periods.select("person_id", F.unix_date(utc_date("start_date")).alias("from"),
                              F.unix_date(utc_date("end_date")).alias("to"))
    starts = firsts.filter("era_table = 'drug_era'").join(observed, "person_id").filter(
        (F.col("from") <= F.col("day") - days) & (F.col("to") >= F.col("day") + days)).select(
        "person_id", F.col("source_value").alias("drug"), F.col("day").alias("started"))
    stretch = lambda day: F.floor(day / F.lit(2 * days + 1))
    near = starts.withColumn("stretch", F.explode(F.sequence(stretch(F.col("started") - days),
                                                             stretch(F.col("started") + days))))
    found = firsts.filter("era_table = 'condition_era'").select(
        "person_id", F.col("source_value").alias("diagnosis"), "day", stretch(F.col("day")).alias("stretch"))
    after = F.col("day") - F.col("started")
    cases = (near.join(found, ["person_id", "stretch"]).filter((F.abs(after) <= days) & (after != 0))
             .groupBy("drug", "diagnosis").agg(F.count(F.when(after < 0, 1)).alias("cases_before"),
                                               F.count(F.when(after > 0, 1)).alias("cases_after")))
    exposed = starts.groupBy("drug").agg(F.count(F.lit(1)).alias("exposed"))
    return cases.join(exposed, "drug").select(
        "drug", "diagnosis", "exposed", "cases_before", "cases_after",
        F.when(F.col("cases_before") > 0, F.col("cases_after") / F.col("cases_before")).alias("ratio"))


# DuckDB SQL stating the same results over views named after the source tables.
_PERIODS = """periods AS (
  SELECT p.person_id, CAST(min(CAST(start AS TIMESTAMP)) AS DATE) AS low, CAST(max(CAST(stop AS TIMESTAMP)) AS DATE) AS high
  FROM encounters e JOIN person p ON e.patient = p.person_source_value GROUP BY 1)"""

QUALITY_REPORT_SQL = f"""
WITH {_VISIT_OCCURRENCE}, {_events_sql(*CHILD_TABLES)}, {_PERIODS},
records AS (
  SELECT omop_table, person_id, f.visit_occurrence_id_new AS visit_id, CAST(start_datetime AS DATE) AS first,
         CAST(end_datetime AS DATE) AS last
  FROM events e LEFT JOIN final_ids f ON e.encounter = f.encounter_id
  UNION ALL SELECT 'visit_occurrence', person_id, visit_occurrence_id, CAST(visit_start_date AS DATE),
                   CAST(visit_end_date AS DATE) FROM visit_occurrence),
facts AS (
  SELECT r.*, CAST(p.birth_datetime AS DATE) AS birth, d.death, o.low, o.high, CAST(v.visit_start_date AS DATE) AS opened,
         CAST(v.visit_end_date AS DATE) AS closed
  FROM records r JOIN person p USING (person_id)
  LEFT JOIN (SELECT id, max(deathdate) AS death FROM patients GROUP BY 1) d ON d.id = p.person_source_value
  LEFT JOIN periods o ON o.person_id = r.person_id
  LEFT JOIN visit_occurrence v ON v.person_id = r.person_id AND v.visit_occurrence_id = r.visit_id),
judged AS (
  SELECT omop_table, 'end_before_start' AS "check", last < first AS failed FROM facts
  UNION ALL SELECT omop_table, 'before_birth', first < birth FROM facts
  UNION ALL SELECT omop_table, 'after_death', first > death FROM facts
  UNION ALL SELECT omop_table, 'outside_observation',
                   CASE WHEN low IS NOT NULL AND high IS NOT NULL THEN first < low OR first > high END FROM facts
  UNION ALL SELECT omop_table, 'outside_visit',
                   CASE WHEN opened IS NOT NULL AND closed IS NOT NULL THEN first < opened OR first > closed END
            FROM facts WHERE omop_table <> 'visit_occurrence'
  UNION ALL SELECT omop_table, 'no_visit', visit_id IS NULL FROM facts WHERE omop_table <> 'visit_occurrence')
SELECT omop_table, "check", count(failed) AS judged, count(*) FILTER (WHERE failed) AS failed,
       CASE WHEN count(failed) > 0 THEN count(*) FILTER (WHERE failed) / count(failed) END AS share
FROM judged GROUP BY 1, 2
"""

DRUG_SAFETY_SIGNALS_SQL = f"""
WITH {_PERSON}, {_events_sql("conditions", "medications", "immunizations")}, {_PERIODS},
firsts AS (SELECT omop_table, person_id, source_value, CAST(min(start_datetime) AS DATE) AS day FROM events
           WHERE source_value IS NOT NULL AND start_datetime IS NOT NULL GROUP BY 1, 2, 3),
starts AS (SELECT f.* FROM firsts f JOIN periods p USING (person_id)
           WHERE omop_table = 'drug_exposure' AND low <= day - 30 AND high >= day + 30)
SELECT s.source_value AS drug, d.source_value AS diagnosis,
       (SELECT count(*) FROM starts a WHERE a.source_value = s.source_value) AS exposed,
       count(*) FILTER (WHERE d.day < s.day) AS cases_before, count(*) FILTER (WHERE d.day > s.day) AS cases_after,
       CASE WHEN count(*) FILTER (WHERE d.day < s.day) > 0
            THEN count(*) FILTER (WHERE d.day > s.day) / count(*) FILTER (WHERE d.day < s.day) END AS ratio
FROM starts s JOIN firsts d ON d.person_id = s.person_id AND d.omop_table = 'condition_occurrence'
                           AND d.day <> s.day AND d.day BETWEEN s.day - 30 AND s.day + 30
GROUP BY 1, 2
"""
