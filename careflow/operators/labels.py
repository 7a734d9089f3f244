"""30-day readmission labels, the censored cohort and label-rate reports.

The label looks at each patient's encounters in time order. A per-patient
window would put a placeholder patient holding a tenth of all encounters into
one task, so the neighbouring encounter is found with a day-bucketed scan
(``careflow.functions.scan``) that gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.scan import neighbor_values
from careflow.functions.time import micros_between, utc_day_number, utc_month_start

READMIT_WINDOW_SECONDS = 30 * 86400
_WINDOW_MICROS = READMIT_WINDOW_SECONDS * 1_000_000

LABEL_COLUMNS = ["id", "patient", "start", "stop", "readmit_30d"]


def encounter_timeline(enc: DataFrame) -> DataFrame:
    """Distinct (id, patient, start, stop) rows: exact repeats collapse, while
    re-sends with another stop stay separate rows."""
    return enc.select("id", "patient", "start", "stop").distinct()


def readmission_label(enc: DataFrame, days: int = 30, direction: str = "backward") -> DataFrame:
    """Label each encounter with ``readmit_30d``.

    ``backward`` (default): 1 when the encounter starts less than ``days`` days
    after the patient's previous encounter stopped (overlaps give 1).
    ``forward``: 1 when the patient's next encounter starts less than ``days``
    days after this one stops. A patient's rows are ordered by start, stop,
    id ascending with NULLs first; rows with a NULL patient or start get 0 and
    are nobody's neighbour.
    """
    window_micros = days * 86400 * 1_000_000
    rows = encounter_timeline(enc)
    valid = rows.filter(F.col("patient").isNotNull() & F.col("start").isNotNull())
    invalid = rows.filter(F.col("patient").isNull() | F.col("start").isNull())
    order = ["start", "stop", "id"]
    bucket = utc_day_number("start")
    if direction == "backward":
        scanned = neighbor_values(valid, ["patient"], bucket, order, ["stop"], "previous",
                                  prefix="prev_", exists_col="has_prev")
        gap = micros_between("start", "prev_stop")
        hit = F.col("has_prev") & F.col("prev_stop").isNotNull() & (gap < F.lit(window_micros))
    elif direction == "forward":
        scanned = neighbor_values(valid, ["patient"], bucket, order, ["start"], "next",
                                  prefix="next_", exists_col="has_next")
        gap = micros_between("next_start", "stop")
        hit = F.col("has_next") & F.col("stop").isNotNull() & (gap < F.lit(window_micros))
    else:
        raise ValueError("direction is 'backward' or 'forward'")
    labelled = scanned.select("id", "patient", "start", "stop",
                              F.when(hit, 1).otherwise(0).cast("int").alias("readmit_30d"))
    return labelled.unionByName(invalid.withColumn("readmit_30d", F.lit(0).cast("int")))


def censored_cohort(labelled: DataFrame, enc: DataFrame, days: int = 30) -> DataFrame:
    """Keep labelled encounters that start more than ``days`` days before the
    latest stop of the encounters table; applied after labelling.

    The latest stop is a scalar subquery: Spark computes it once at run time,
    with no cross join and nothing collected while the plan is built.
    """
    latest_stop = enc.select(F.max("stop")).scalar()
    margin = F.unix_micros(latest_stop) - F.unix_micros(F.col("start"))
    return labelled.filter(F.col("start").isNotNull() & (margin > F.lit(days * 86400 * 1_000_000)))


def monthly_readmission_rate(cohort: DataFrame) -> DataFrame:
    """Share of each UTC start month's cohort encounters labelled 1."""
    return (cohort.groupBy(utc_month_start("start").alias("month"))
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.sum(F.when(F.col("readmit_30d") == 1, 1).otherwise(0)).cast("long").alias("readmissions"))
            .withColumn("rate", (F.col("readmissions") / F.col("encounters")).cast("double")))


def readmission_rate_by_group(cohort: DataFrame, pat: DataFrame) -> DataFrame:
    """Readmission rate by the patient's raw gender and race.

    A cohort row counts once under each distinct (gender, race) found among
    the patient rows with its id, and under (NULL, NULL) when there is none.
    """
    groups = (pat.filter(F.col("id").isNotNull())
              .select(F.col("id").alias("__pid"), "gender", "race").distinct())
    joined = cohort.join(groups, cohort["patient"] == groups["__pid"], "left")
    return (joined.groupBy("gender", "race")
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.sum(F.when(F.col("readmit_30d") == 1, 1).otherwise(0)).cast("long").alias("readmissions"))
            .withColumn("rate", (F.col("readmissions") / F.col("encounters")).cast("double")))


def monthly_encounter_volume(enc: DataFrame) -> DataFrame:
    """Stored encounter rows per UTC start month (NULL month for NULL starts)."""
    return enc.groupBy(utc_month_start("start").alias("month")).agg(
        F.count(F.lit(1)).alias("encounters"))


# DuckDB SQL stating the same results for the label queries, over views named after the tables.
READMISSION_LABEL_SQL = """
WITH base AS (
  SELECT DISTINCT id, patient, CAST(start AS TIMESTAMP) AS start, CAST(stop AS TIMESTAMP) AS stop
  FROM encounters
), valid AS (
  SELECT *, lag(stop) OVER w AS prev_stop, lag(1) OVER w AS prev_exists
  FROM base WHERE patient IS NOT NULL AND start IS NOT NULL
  WINDOW w AS (PARTITION BY patient ORDER BY start ASC NULLS FIRST, stop ASC NULLS FIRST, id ASC NULLS FIRST)
)
SELECT id, patient, start, stop,
       CAST(CASE WHEN prev_exists IS NOT NULL AND prev_stop IS NOT NULL
                  AND epoch_us(start) - epoch_us(prev_stop) < 2592000000000 THEN 1 ELSE 0 END AS INTEGER) AS readmit_30d
FROM valid
UNION ALL
SELECT id, patient, start, stop, CAST(0 AS INTEGER) FROM base WHERE patient IS NULL OR start IS NULL
"""

READMISSION_LABEL_FORWARD_SQL = """
WITH base AS (
  SELECT DISTINCT id, patient, CAST(start AS TIMESTAMP) AS start, CAST(stop AS TIMESTAMP) AS stop
  FROM encounters
), valid AS (
  SELECT *, lead(start) OVER w AS next_start, lead(1) OVER w AS next_exists
  FROM base WHERE patient IS NOT NULL AND start IS NOT NULL
  WINDOW w AS (PARTITION BY patient ORDER BY start ASC NULLS FIRST, stop ASC NULLS FIRST, id ASC NULLS FIRST)
)
SELECT id, patient, start, stop,
       CAST(CASE WHEN next_exists IS NOT NULL AND stop IS NOT NULL
                  AND epoch_us(next_start) - epoch_us(stop) < 2592000000000 THEN 1 ELSE 0 END AS INTEGER) AS readmit_30d
FROM valid
UNION ALL
SELECT id, patient, start, stop, CAST(0 AS INTEGER) FROM base WHERE patient IS NULL OR start IS NULL
"""

CENSORED_COHORT_SQL = f"""
WITH labelled AS ({READMISSION_LABEL_SQL}),
latest AS (SELECT max(CAST(stop AS TIMESTAMP)) AS m FROM encounters)
SELECT l.* FROM labelled l, latest
WHERE l.start IS NOT NULL AND epoch_us(latest.m) - epoch_us(l.start) > 2592000000000
"""

MONTHLY_READMISSION_RATE_SQL = f"""
WITH cohort AS ({CENSORED_COHORT_SQL})
SELECT date_trunc('month', start) AS month, count(*) AS encounters,
       CAST(sum(CASE WHEN readmit_30d = 1 THEN 1 ELSE 0 END) AS BIGINT) AS readmissions,
       CAST(sum(CASE WHEN readmit_30d = 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS rate
FROM cohort GROUP BY 1
"""

READMISSION_RATE_BY_GROUP_SQL = f"""
WITH cohort AS ({CENSORED_COHORT_SQL}),
groups AS (SELECT DISTINCT id AS pid, gender, race FROM patients WHERE id IS NOT NULL)
SELECT g.gender, g.race, count(*) AS encounters,
       CAST(sum(CASE WHEN readmit_30d = 1 THEN 1 ELSE 0 END) AS BIGINT) AS readmissions,
       CAST(sum(CASE WHEN readmit_30d = 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS rate
FROM cohort c LEFT JOIN groups g ON c.patient = g.pid
GROUP BY 1, 2
"""

MONTHLY_ENCOUNTER_VOLUME_SQL = """
SELECT date_trunc('month', CAST(start AS TIMESTAMP)) AS month, count(*) AS encounters
FROM encounters GROUP BY 1
"""
