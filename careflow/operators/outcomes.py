"""What happens to patients over time: how they are treated, and when they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.scan import neighbor_values
from careflow.functions.time import MICROS_PER_DAY, utc_day_number


def treatment_pathways(medications: DataFrame) -> DataFrame:
    """Which drugs patients get for a diagnosis, in which order, and how often.

    A patient's pathway lists each drug once, by its first start; drugs that
    started together stand in order of their code. Refills reduce to one row
    per patient and drug before any list is built, so a list is never longer
    than the catalogue of drugs. Rows without patient, start, drug or
    diagnosis are left out.
    """
    first = (medications.dropna(subset=["patient", "start", "code", "reasoncode"])
             .groupBy("patient", "reasoncode", "code").agg(F.min("start").alias("first")))
    pathway = F.sort_array(F.collect_list(F.struct("first", "code")))["code"]
    patients = (first.groupBy("patient", "reasoncode").agg(pathway.alias("pathway"))
                .groupBy("reasoncode", "pathway").agg(F.count(F.lit(1)).alias("patients")))
    treated = patients.groupBy("reasoncode").agg(F.sum("patients").alias("treated"))
    return patients.join(treated, "reasoncode").select(
        "reasoncode", "pathway", "patients", (F.col("patients") / F.col("treated")).alias("share"))


def time_to_readmission(enc: DataFrame) -> DataFrame:
    """Kaplan-Meier curves of the days from discharge to the patient's next
    contact, per encounter class.

    Discharges without a later contact count as under observation until the
    latest stop in the table. A corrected stop isn't a return: of contacts that
    differ only in their stop, the latest stop counts. One row per class and
    day on which anyone returned.
    """
    contact = ["id", "patient", "start", "encounterclass"]
    contacts = enc.filter(F.col("patient").isNotNull() & F.col("start").isNotNull()).groupBy(*contact).agg(
        F.max("stop").alias("stop"))
    followed = neighbor_values(contacts, ["patient"], utc_day_number("start"), ["start", "stop", "id", "encounterclass"],
                               ["start"], "next", prefix="next_").filter(F.col("stop").isNotNull())
    latest_stop = enc.select(F.max("stop")).scalar()
    until = F.unix_micros(F.coalesce("next_start", latest_stop)) - F.unix_micros("stop")
    day = F.greatest(F.lit(0), F.floor(until / F.lit(MICROS_PER_DAY))).cast("long")
    # One row per class and day: windows over a class are no longer than the calendar.
    days = followed.groupBy("encounterclass", day.alias("day")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("next_start").alias("returns"))
    by_class = Window.partitionBy("encounterclass").orderBy("day")
    still = F.sum("leaving").over(by_class.rowsBetween(0, Window.unboundedFollowing))
    staying = F.product(1 - F.col("returns") / F.col("at_risk")).over(
        by_class.rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("at_risk", still).withColumn("not_returned", staying).filter("returns > 0").select(
        "encounterclass", "day", "at_risk", "returns", "not_returned")


# DuckDB SQL stating the same results over views named after the source tables.
TREATMENT_PATHWAYS_SQL = """
WITH firsts AS (SELECT patient, reasoncode, code, min(start) AS first FROM medications
                WHERE patient IS NOT NULL AND start IS NOT NULL AND code IS NOT NULL AND reasoncode IS NOT NULL
                GROUP BY ALL),
pathways AS (SELECT patient, reasoncode, list(code ORDER BY first, code) AS pathway FROM firsts GROUP BY ALL)
SELECT reasoncode, pathway, count(*) AS patients,
       count(*) / (SELECT count(*) FROM pathways a WHERE a.reasoncode = p.reasoncode) AS share
FROM pathways p GROUP BY reasoncode, pathway
"""

TIME_TO_READMISSION_SQL = """
WITH contacts AS (SELECT id, patient, CAST(start AS TIMESTAMP) AS start, encounterclass, max(CAST(stop AS TIMESTAMP)) AS stop
                  FROM encounters WHERE patient IS NOT NULL AND start IS NOT NULL GROUP BY ALL),
followed AS (SELECT *, lead(start) OVER (PARTITION BY patient ORDER BY start, stop NULLS FIRST, id NULLS FIRST,
                                         encounterclass NULLS FIRST) AS next FROM contacts),
discharges AS (
  SELECT encounterclass, next IS NOT NULL AS returned,
         greatest(0, (epoch_us(coalesce(next, (SELECT max(CAST(stop AS TIMESTAMP)) FROM encounters))) - epoch_us(stop))
                     // 86400000000) AS day
  FROM followed WHERE stop IS NOT NULL),
days AS (SELECT encounterclass, day, count(*) FILTER (WHERE returned) AS returns FROM discharges GROUP BY ALL),
risk AS (SELECT d.*, (SELECT count(*) FROM discharges a WHERE a.encounterclass IS NOT DISTINCT FROM d.encounterclass
                                                          AND a.day >= d.day) AS at_risk
         FROM days d WHERE returns > 0)
SELECT encounterclass, day, at_risk, returns,
       product(1 - returns / at_risk) OVER (PARTITION BY encounterclass ORDER BY day) AS not_returned
FROM risk
"""
