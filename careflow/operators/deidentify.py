"""Exports for researchers: linked records in time order, without identities.

Ids become keyed hashes (HMAC-SHA-256). Whoever lacks the secret can't compute
them, not even from a list of all ids. Dates become days since the patient's
first encounter. Names, identity numbers, addresses, organizations and free text
stay behind; observations keep only numbers as values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.time import utc_date

OLDEST_SHOWN = 90  # birth years of people who may be this old or older are hidden
_BLOCK = 64  # bytes in a block of SHA-256
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
TRAITS = ("gender", "race", "state")
KEPT = {
    "conditions": ("code",),
    "procedures": ("code", "base_cost", "reasoncode"),
    "observations": ("category", "code", "value", "units", "type"),
    "medications": ("code", "base_cost", "payer_coverage", "dispenses", "totalcost", "reasoncode"),
    "immunizations": ("code", "base_cost"),
}


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a string column as hex digits; NULL stays NULL."""
    if not 16 <= len(secret) <= _BLOCK:
        raise ValueError(f"the secret must have 16 to {_BLOCK} bytes")
    key = secret.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def _people(pat: DataFrame, enc: DataFrame, secret: bytes) -> DataFrame:
    """Per patient id: key, first day, and the traits on which all its rows agree."""
    agreed = lambda c: F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c))
    traits = (pat.filter("id IS NOT NULL").select(F.col("id").alias("patient"), F.year("birthdate").alias("birth_year"), *TRAITS)
              .groupBy("patient").agg(*[agreed(c).alias(c) for c in ("birth_year", *TRAITS)]))
    first = enc.filter("patient IS NOT NULL").groupBy("patient").agg(utc_date(F.min("start")).alias("first_day"))
    latest = enc.select(F.year(utc_date(F.max("start")))).scalar()
    shown = F.when(latest - F.col("birth_year") < OLDEST_SHOWN, F.col("birth_year"))
    return traits.join(first, "patient", "full").withColumn("birth_year", shown).withColumn(
        "person_key", keyed_hash(F.col("patient"), secret))


def deidentified_tables(tables: dict, secret: bytes) -> dict[str, DataFrame]:
    """The seven source tables by name, made safe to share.

    Encounters without id, patient or start are left out, and so are child rows
    without a patient or date. Repeated rows stay. Days of patients without an
    encounter are NULL, as they have no first day.
    """
    people = _people(tables["patients"], tables["encounters"], secret)
    placed = people.select("patient", "person_key", "first_day")

    def day(rows: DataFrame, column: str) -> Column:
        date = F.col(column) if dict(rows.dtypes)[column] == "date" else utc_date(column)
        return F.datediff(date, "first_day")

    enc = tables["encounters"].dropna(subset=["id", "patient", "start"])
    out = {
        "patients": people.filter("patient IS NOT NULL").select("person_key", "birth_year", *TRAITS),
        "encounters": enc.select("id", "patient", "start", "stop", "encounterclass", "code", "reasoncode").join(
            people, "patient").select(
            "person_key", keyed_hash(F.col("id"), secret).alias("encounter_key"), day(enc, "start").alias("day"),
            day(enc, "stop").alias("end_day"), "encounterclass", "code", "reasoncode", "birth_year", *TRAITS),
    }
    for name, kept in KEPT.items():
        rows, start = tables[name], "start" if "start" in tables[name].columns else "date"
        end = day(rows, "stop") if "stop" in rows.columns else F.lit(None).cast("int")
        values = [F.when(F.col(c).rlike(_NUMBER), F.col(c).cast("double")).alias(c) if c == "value" else F.col(c) for c in kept]
        out[name] = rows.dropna(subset=["patient", start]).join(placed, "patient").select(
            "person_key", keyed_hash(F.col("encounter"), secret).alias("encounter_key"), day(rows, start).alias("day"),
            end.alias("end_day"), *values)
    return out


# DuckDB SQL stating the exported encounters; plain ids stand where the export has keyed hashes.
DEIDENTIFIED_ENCOUNTERS_SQL = """
WITH traits AS (
  SELECT id, CASE WHEN count(DISTINCT year(birthdate)) = 1 AND count(birthdate) = count(*) THEN min(year(birthdate)) END AS born,
         CASE WHEN count(DISTINCT gender) = 1 AND count(gender) = count(*) THEN min(gender) END AS gender,
         CASE WHEN count(DISTINCT race) = 1 AND count(race) = count(*) THEN min(race) END AS race,
         CASE WHEN count(DISTINCT state) = 1 AND count(state) = count(*) THEN min(state) END AS state
  FROM patients GROUP BY id),
firsts AS (SELECT patient, CAST(min(CAST(start AS TIMESTAMP)) AS DATE) AS first FROM encounters GROUP BY patient)
SELECT e.patient, e.id, CAST(CAST(start AS TIMESTAMP) AS DATE) - first AS day,
       CAST(CAST(stop AS TIMESTAMP) AS DATE) - first AS end_day, encounterclass, code, reasoncode,
       CASE WHEN (SELECT year(max(CAST(start AS TIMESTAMP))) FROM encounters) - born < 90 THEN born END AS birth_year,
       t.gender, t.race, t.state
FROM encounters e JOIN firsts f ON e.patient = f.patient LEFT JOIN traits t ON t.id = e.patient
WHERE e.id IS NOT NULL AND start IS NOT NULL
"""
