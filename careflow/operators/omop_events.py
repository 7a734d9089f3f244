"""OMOP event tables, the eras built from them, and incidence rates.

Diagnoses, procedures, drugs, measurements and observations go through one
tagged union, so persons and visits are looked up once for all of them. Eras
and incidence rates then work on days: all occurrences of a code that start on
one day reduce to one row, so no person's history is ever longer than the
calendar and plain windows per person and code stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.time import date_midnight, utc_date
from careflow.operators.omop import _PERSON
from careflow.operators.visits import _FINAL_IDS
from careflow.schemas import CHILD_TABLES
from careflow.session import work_path

EVENT_TABLES = ("condition_occurrence", "procedure_occurrence", "drug_exposure", "measurement", "observation")
ERA_TABLES = {"condition_occurrence": "condition_era", "drug_exposure": "drug_era"}
EVENT_COLUMNS = ["omop_table", "person_id", "visit_occurrence_id", "start_datetime", "end_datetime", "source_value",
                 "value_as_number", "value_source_value", "unit_source_value"]
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
DAYS_PER_YEAR = 365.25


def _source_events(rows: DataFrame, omop_table, start: str, end: str | None, value: str | None = None,
                   unit: str | None = None) -> DataFrame:
    """One source's distinct rows in the shared columns; dates become 00:00 UTC."""
    def instant(column: str | None):
        if column is None:
            return F.lit(None).cast("timestamp")
        return date_midnight(column) if dict(rows.dtypes)[column] == "date" else F.col(column)

    text = [F.col(c) if c else F.lit(None).cast("string") for c in (value, unit)]
    number = F.when(omop_table.eqNullSafe(F.lit("measurement")) & text[0].rlike(_NUMBER), text[0].cast("double"))
    return rows.distinct().select(
        omop_table.alias("omop_table"), "patient", "encounter", instant(start).alias("start_datetime"),
        instant(end).alias("end_datetime"), F.col("code").cast("string").alias("source_value"),
        number.alias("value_as_number"), text[0].alias("value_source_value"), text[1].alias("unit_source_value"))


def source_events(tables: dict) -> DataFrame:
    """Events of the source tables given by name, each row tagged with its OMOP
    table. Exact repeats of a source row count once."""
    measured = F.when(F.col("type") == "numeric", "measurement").otherwise("observation")
    sources = {
        "conditions": lambda t: _source_events(t, F.lit("condition_occurrence"), "start", "stop"),
        "procedures": lambda t: _source_events(t, F.lit("procedure_occurrence"), "start", "stop"),
        "medications": lambda t: _source_events(t, F.lit("drug_exposure"), "start", "stop"),
        "immunizations": lambda t: _source_events(t, F.lit("drug_exposure"), "date", None),
        "observations": lambda t: _source_events(t, measured, "date", None, "value", "units"),
    }
    out = None
    for name, table in tables.items():
        rows = sources[name](table)
        out = rows if out is None else out.unionByName(rows)
    return out


def with_persons(events: DataFrame, person: DataFrame) -> DataFrame:
    """One row per event and person row of its patient; events of unknown
    patients drop out."""
    who = person.select("person_id", "person_source_value")
    return events.join(who, events["patient"] == who["person_source_value"], "inner").drop(
        "patient", "person_source_value")


def clinical_events(tables: dict, person: DataFrame, final_ids: DataFrame) -> DataFrame:
    """Rows of the five OMOP event tables, tagged by ``omop_table``, with the
    person and the visit chosen for the event's encounter (NULL without one)."""
    visit = final_ids.filter(F.col("encounter_id").isNotNull()).select(
        F.col("encounter_id").alias("encounter"), F.col("visit_occurrence_id_new").alias("visit_occurrence_id"))
    return with_persons(source_events(tables), person).join(visit, "encounter", "left").select(*EVENT_COLUMNS)


def write_tables(rows: DataFrame, tag: str, names: tuple[str, ...], out_root: str) -> DataFrame:
    """Write one table per value of ``tag`` to ``<out_root>/<name>``, replacing
    what is there, and return them read back and tagged again.

    All are computed in one pass into a new folder under ``out_root``, from
    which each table is copied; a name without rows gives an empty table.
    """
    spark, root = rows.sparkSession, out_root.rstrip("/")
    stage = work_path(spark, "tagged-tables")
    rows.write.partitionBy(tag).parquet(stage)
    columns = [c for c in rows.columns if c != tag]
    staged = spark.read.schema(rows.schema).parquet(stage)
    out = None
    for name in names:
        staged.filter(F.col(tag) == name).select(*columns).write.mode("overwrite").parquet(f"{root}/{name}")
        table = spark.read.parquet(f"{root}/{name}").select(F.lit(name).alias(tag), *columns)
        out = table if out is None else out.unionByName(table)
    return out.select(*rows.columns)


def eras(events: DataFrame, tolerance_days: int = 30) -> DataFrame:
    """Continuous spans in which a person has a diagnosis or takes a drug.

    ``events`` are rows of ``condition_occurrence`` and ``drug_exposure``; those
    without a code or start are left out. An occurrence runs from its start day
    to its end day, or for one day more than its start day when the end is
    missing or earlier. Occurrences at most ``tolerance_days`` apart share an
    era. ``gap_days`` counts the days of the era that no occurrence covers.
    """
    table = F.create_map(*[F.lit(x) for pair in ERA_TABLES.items() for x in pair])
    start, end = utc_date("start_datetime"), utc_date("end_datetime")
    key = ["era_table", "person_id", "source_value"]
    # Of the occurrences that start on one day, only the latest end matters.
    days = (events.filter(F.col("omop_table").isin(list(ERA_TABLES)) & F.col("source_value").isNotNull()
                          & F.col("start_datetime").isNotNull())
            .select(table[F.col("omop_table")].alias("era_table"), "person_id", "source_value", start.alias("first"),
                    F.when(end >= start, end).otherwise(F.date_add(start, 1)).alias("last"))
            .groupBy(*key, "first").agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("occurrences")))
    in_order = Window.partitionBy(*key).orderBy("first")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("reached").isNull() | (F.datediff("first", "reached") > tolerance_days)
    # Days that this row covers and no earlier one did.
    new_days = F.greatest(F.lit(0), F.datediff("last", F.greatest(F.date_sub("first", 1), "reached")))
    spans = (days.withColumn("reached", reached).withColumn("opens", opens.cast("int"))
             .withColumn("covered", new_days).withColumn("era", F.sum("opens").over(in_order))
             .groupBy(*key, "era").agg(F.min("first").alias("era_start"), F.max("last").alias("era_end"),
                                       F.sum("occurrences").alias("occurrences"), F.sum("covered").alias("covered")))
    gap = F.datediff("era_end", "era_start") + 1 - F.col("covered")
    return spans.select(*key, "era_start", "era_end", "occurrences", gap.cast("long").alias("gap_days"))


def _days_by_year(spans: DataFrame, *keys: str) -> DataFrame:
    """Days of the spans ``first`` to ``last`` per calendar year, summed by ``keys``."""
    years = F.explode(F.sequence(F.year("first"), F.year("last")))
    in_year = F.datediff(F.least("last", F.make_date("year", F.lit(12), F.lit(31))),
                         F.greatest("first", F.make_date("year", F.lit(1), F.lit(1)))) + 1
    return (spans.filter(F.col("first") <= F.col("last")).select(*keys, "first", "last", years.alias("year"))
            .groupBy(*keys, "year").agg(F.sum(in_year.cast("long")).alias("days")))


def incidence_rates(conditions: DataFrame, periods: DataFrame) -> DataFrame:
    """New cases of every diagnosis per calendar year, relative to the time at risk.

    ``conditions`` are person_id, source_value and start_datetime of diagnoses,
    ``periods`` the observation periods. A person is at risk of a diagnosis on
    observed days up to the first occurrence. That time is found by
    complement: all observed days of everyone, less the observed days that
    follow a first occurrence. So nobody is paired with diagnoses they never had.
    Years are those on which anyone was observed; diagnoses without a case in
    a year appear with zero cases.
    """
    observed = periods.select("person_id", utc_date("start_date").alias("first"), utc_date("end_date").alias("last")) \
        .filter(F.col("first") <= F.col("last"))
    onset = (conditions.filter(F.col("source_value").isNotNull() & F.col("start_datetime").isNotNull())
             .groupBy("person_id", "source_value").agg(F.min(utc_date("start_datetime")).alias("onset")))
    known = onset.join(observed, "person_id")
    after = _days_by_year(known.withColumn("first", F.greatest("first", F.date_add("onset", 1))), "source_value")
    cases = (known.filter(F.col("onset").between(F.col("first"), F.col("last")))
             .groupBy("source_value", F.year("onset").alias("year")).agg(F.count(F.lit(1)).alias("cases")))
    # One row per calendar year, so this list is short.
    years = [(r["year"], r["days"]) for r in _days_by_year(observed).collect()]
    calendar = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(d).cast("long").alias("observed")) for y, d in years])
    diagnoses = onset.select("source_value").distinct()
    if not years:
        diagnoses, calendar = diagnoses.limit(0), F.array(F.struct(F.lit(0).alias("year"),
                                                                   F.lit(0).cast("long").alias("observed")))
    grid = diagnoses.select("source_value", F.inline(calendar))
    days = F.col("observed") - F.coalesce("days", F.lit(0))
    return (grid.join(after, ["source_value", "year"], "left").join(cases, ["source_value", "year"], "left")
            .select("source_value", F.col("year").cast("int").alias("year"),
                    F.coalesce("cases", F.lit(0)).alias("cases"), days.alias("person_days"))
            .withColumn("incidence", F.when(F.col("person_days") > 0,
                                            F.col("cases") * 1000 * DAYS_PER_YEAR / F.col("person_days"))))


# DuckDB SQL stating the same results over views named after the source tables.
def _events_sql(*sources: str) -> str:
    """A CTE named events over the given sources' distinct rows, joined to persons."""
    selects = {
        "conditions": "'condition_occurrence', patient, encounter, CAST(start AS TIMESTAMP), CAST(stop AS TIMESTAMP), "
                      "CAST(code AS VARCHAR), NULL, NULL",
        "procedures": "'procedure_occurrence', patient, encounter, CAST(start AS TIMESTAMP), CAST(stop AS TIMESTAMP), "
                      "CAST(code AS VARCHAR), NULL, NULL",
        "medications": "'drug_exposure', patient, encounter, CAST(start AS TIMESTAMP), CAST(stop AS TIMESTAMP), "
                       "CAST(code AS VARCHAR), NULL, NULL",
        "immunizations": "'drug_exposure', patient, encounter, CAST(date AS TIMESTAMP), NULL, CAST(code AS VARCHAR), "
                         "NULL, NULL",
        "observations": "CASE WHEN type = 'numeric' THEN 'measurement' ELSE 'observation' END, patient, encounter, "
                        "CAST(date AS TIMESTAMP), NULL, code, value, units",
    }
    union = "\n  UNION ALL ".join(f"SELECT {selects[s]} FROM (SELECT DISTINCT * FROM {s})" for s in sources)
    return f"""sources(omop_table, patient, encounter, start_datetime, end_datetime, source_value, value, unit) AS (
  {union}),
events AS (SELECT s.*, p.person_id FROM sources s JOIN person p ON s.patient = p.person_source_value)"""


CLINICAL_EVENTS_SQL = f"""
WITH {_FINAL_IDS}, {_PERSON}, {_events_sql(*CHILD_TABLES)}
SELECT omop_table, person_id, f.visit_occurrence_id_new AS visit_occurrence_id, start_datetime, end_datetime, source_value,
       CASE WHEN omop_table = 'measurement' AND regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')
            THEN CAST(value AS DOUBLE) END AS value_as_number, value AS value_source_value, unit AS unit_source_value
FROM events e LEFT JOIN final_ids f ON e.encounter = f.encounter_id
"""

# Every covered day is listed, so that eras and gaps follow from the calendar alone.
ERAS_SQL = f"""
WITH {_PERSON}, {_events_sql("conditions", "medications", "immunizations")},
spans AS (
  SELECT replace(replace(omop_table, 'occurrence', 'era'), 'exposure', 'era') AS era_table, person_id, source_value,
         CAST(start_datetime AS DATE) AS first,
         CASE WHEN CAST(end_datetime AS DATE) >= CAST(start_datetime AS DATE) THEN CAST(end_datetime AS DATE)
              ELSE CAST(start_datetime AS DATE) + 1 END AS last
  FROM events WHERE source_value IS NOT NULL AND start_datetime IS NOT NULL),
days AS (SELECT DISTINCT era_table, person_id, source_value,
                CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
breaks AS (SELECT *, coalesce(day - lag(day) OVER w > 30, true) AS opens FROM days
           WINDOW w AS (PARTITION BY era_table, person_id, source_value ORDER BY day)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY era_table, person_id, source_value ORDER BY day) AS era
             FROM breaks),
eras AS (SELECT era_table, person_id, source_value, era, min(day) AS era_start, max(day) AS era_end,
                max(day) - min(day) + 1 - count(*) AS gap_days FROM numbered GROUP BY ALL)
SELECT e.era_table, e.person_id, e.source_value, era_start, era_end, count(*) AS occurrences, gap_days
FROM eras e JOIN spans s ON s.era_table = e.era_table AND s.person_id = e.person_id AND s.source_value = e.source_value
                        AND s.first BETWEEN era_start AND era_end
GROUP BY ALL
"""

# Every person is paired with every diagnosis here, which only small tables allow.
INCIDENCE_RATES_SQL = f"""
WITH {_PERSON}, {_events_sql("conditions")},
periods AS (SELECT p.person_id, CAST(min(CAST(start AS TIMESTAMP)) AS DATE) AS first,
                   CAST(max(CAST(stop AS TIMESTAMP)) AS DATE) AS last
            FROM encounters e JOIN person p ON e.patient = p.person_source_value GROUP BY 1),
observed AS (SELECT * FROM periods WHERE first <= last),
years AS (SELECT DISTINCT unnest(generate_series(year(first), year(last))) AS year FROM observed),
onset AS (SELECT person_id, source_value, CAST(min(start_datetime) AS DATE) AS onset FROM events
          WHERE source_value IS NOT NULL AND start_datetime IS NOT NULL GROUP BY 1, 2),
risk AS (
  SELECT d.source_value, y.year, o.person_id, f.onset, o.first, o.last,
         greatest(0, least(o.last, coalesce(f.onset, o.last), make_date(y.year, 12, 31))
                     - greatest(o.first, make_date(y.year, 1, 1)) + 1) AS days
  FROM (SELECT DISTINCT source_value FROM onset) d CROSS JOIN years y CROSS JOIN observed o
  LEFT JOIN onset f ON f.person_id = o.person_id AND f.source_value = d.source_value)
SELECT source_value, CAST(year AS INTEGER) AS year,
       count(*) FILTER (WHERE year(onset) = year AND onset BETWEEN first AND last) AS cases,
       CAST(sum(days) AS BIGINT) AS person_days,
       CASE WHEN sum(days) > 0 THEN count(*) FILTER (WHERE year(onset) = year AND onset BETWEEN first AND last)
                                    * 1000 * 365.25::DOUBLE / sum(days) END AS incidence
FROM risk GROUP BY 1, 2
"""
