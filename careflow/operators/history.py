"""What a patient's record held before each encounter began.

Both kinds of history are counts over time, so they come from running sums and
never from pairs of encounters: contacts in a sliding window are the difference
of two running counts, and active codes are the running sum of +1 where a
merged span of a code begins and -1 after it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.scan import running_aggregates
from careflow.functions.time import utc_date, utc_day_number

_FOREVER = "9999-12-31"


def history_keys(enc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encounters that can be placed on a timeline, and the rows that can't.

    An id is accepted when its rows agree on patient, start and class and
    neither patient nor start is NULL. Returns (encounter_id, patient, start,
    encounterclass) and the rejected source rows.
    """
    identity = F.struct("patient", "start", "encounterclass")
    per_id = enc.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("encounter_id")).agg(
        F.min(identity).alias("least"), F.max(identity).alias("most"))
    accepted = per_id.filter(F.col("least").eqNullSafe(F.col("most")) & F.col("least.patient").isNotNull()
                             & F.col("least.start").isNotNull()).select("encounter_id", "least.*")
    good = accepted.select(F.col("encounter_id").alias("__good"))
    return accepted, enc.join(good, enc["id"] == good["__good"], "left_anti")


def prior_contacts(keys: DataFrame, days: int = 365) -> DataFrame:
    """Per patient and start: earlier contacts of the patient by at most ``days``
    days, and how many of them were inpatient and emergency ones."""
    counted = ["prior_encounters", "prior_inpatient", "prior_emergency"]
    starts = keys.groupBy("patient", "start").agg(
        F.count(F.lit(1)).alias(counted[0]), F.count_if(F.col("encounterclass") == "inpatient").alias(counted[1]),
        F.count_if(F.col("encounterclass") == "emergency").alias(counted[2]))
    # Each start asks for the contacts before it, less those before the window opened.
    window_opens = F.timestamp_micros(F.unix_micros("start") - days * 86_400_000_000)
    asked = starts.select("patient", "start", *counted, F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("sign")),
        F.struct(window_opens.alias("at"), F.lit(-1).alias("sign")))))
    present = F.col("sign") == 1
    rows = asked.select("patient", "start", "at", "sign",
                        *[F.when(present, F.col(c)).otherwise(0).alias(c) for c in counted])
    sums = running_aggregates(rows, ["patient"], utc_day_number("at"), [F.col("at"), F.col("sign")],
                              [("sum", c, f"before_{c}") for c in counted], inclusive=False)
    return sums.groupBy("patient", "start").agg(*[
        F.sum(F.col("sign") * F.coalesce(f"before_{c}", F.lit(0))).cast("long").alias(c) for c in counted])


def active_codes(rows: DataFrame, days_asked: DataFrame, out: str) -> DataFrame:
    """Distinct codes that are active for a patient on each day asked for.

    A code is active from the day after its start to its stop day, or for good
    without a stop. ``days_asked`` holds distinct (patient, day); returns it
    with the count ``out``. Every window sees at most one row per calendar day.
    """
    def as_date(column: str):
        return F.col(column) if dict(rows.dtypes)[column] == "date" else utc_date(column)

    spans = (rows.filter(F.col("patient").isNotNull() & F.col("start").isNotNull() & F.col("code").isNotNull())
             .select("patient", "code", F.date_add(as_date("start"), 1).alias("first"),
                     F.coalesce(as_date("stop"), F.lit(_FOREVER).cast("date")).alias("last"))
             .filter(F.col("first") <= F.col("last"))
             .groupBy("patient", "code", "first").agg(F.max("last").alias("last")))
    in_order = Window.partitionBy("patient", "code").orderBy("first")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (spans.withColumn("reached", reached)
              .withColumn("opens", (F.col("reached").isNull() | (F.col("first") > F.col("reached"))).cast("int"))
              .withColumn("span", F.sum("opens").over(in_order))
              .groupBy("patient", "code", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    steps = merged.select("patient", F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("step")))))
    asked = days_asked.select("patient", "day", F.lit(0).alias("step"), F.lit(True).alias("asked"))
    by_day = steps.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("patient", "day").agg(
        F.sum("step").alias("step"), F.max("asked").alias("asked"))
    active = F.sum("step").over(Window.partitionBy("patient").orderBy("day"))
    return by_day.withColumn(out, active).filter("asked").select("patient", "day", F.col(out).cast("long").alias(out))


def encounter_history_features(keys: DataFrame, conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """Recent contacts, active diagnoses and active drugs before each encounter.

    ``keys`` are accepted encounters (``history_keys``). Only what began before
    the encounter counts, so later rows never change a feature.
    """
    placed = keys.withColumn("day", utc_date("start"))
    days = placed.select("patient", "day").distinct()
    return (placed.join(prior_contacts(keys), ["patient", "start"])
            .join(active_codes(conditions, days, "active_conditions"), ["patient", "day"])
            .join(active_codes(medications, days, "active_medications"), ["patient", "day"])
            .select("encounter_id", "prior_encounters", "prior_inpatient", "prior_emergency", "active_conditions",
                    "active_medications"))


# DuckDB SQL stating the same result by comparing every two encounters of a patient.
HISTORY_FEATURES_SQL = """
WITH ids AS (SELECT DISTINCT id, patient, CAST(start AS TIMESTAMP) AS start, encounterclass FROM encounters
             WHERE id IS NOT NULL),
keys AS (SELECT *, CAST(start AS DATE) AS day FROM ids WHERE patient IS NOT NULL AND start IS NOT NULL
         AND id IN (SELECT id FROM ids GROUP BY id HAVING count(*) = 1)),
prior AS (
  SELECT k.id, count(o.id) AS n, count(o.id) FILTER (WHERE o.encounterclass = 'inpatient') AS ip,
         count(o.id) FILTER (WHERE o.encounterclass = 'emergency') AS er
  FROM keys k LEFT JOIN keys o ON o.patient = k.patient AND o.start < k.start AND o.start >= k.start - INTERVAL 365 DAY
  GROUP BY k.id),
c AS (SELECT k.id, count(DISTINCT r.code) AS n FROM keys k LEFT JOIN conditions r ON r.patient = k.patient
      AND CAST(r.start AS DATE) < k.day AND (r.stop IS NULL OR CAST(r.stop AS DATE) >= k.day) GROUP BY k.id),
m AS (SELECT k.id, count(DISTINCT r.code) AS n FROM keys k LEFT JOIN medications r ON r.patient = k.patient
      AND CAST(CAST(r.start AS TIMESTAMP) AS DATE) < k.day
      AND (r.stop IS NULL OR CAST(CAST(r.stop AS TIMESTAMP) AS DATE) >= k.day) GROUP BY k.id)
SELECT p.id AS encounter_id, p.n AS prior_encounters, p.ip AS prior_inpatient, p.er AS prior_emergency,
       c.n AS active_conditions, m.n AS active_medications
FROM prior p JOIN c USING (id) JOIN m USING (id)
"""
