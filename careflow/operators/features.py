"""Feature tables: dummies, patient and encounter features, keyed writes and merges.

A feature table has a key that must be non-NULL and unique. Keys are
validated with one partial aggregate per key (the smallest and largest row of
the key must be equal), so a key repeated millions of times is combined
before it is shuffled. Rejected rows go to a quarantine output with a reason.
Merges never overwrite their own input: every merge writes a new version.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.time import seconds_between, utc_date

# Fixed dummy categories of the readmission model, matched case-sensitively.
PATIENT_CATEGORIES = {
    "marital": ["M", "S"],
    "race": ["asian", "black", "hawaiian", "other", "white"],
    "ethnicity": ["hispanic", "nonhispanic"],
    "gender": ["F", "M"],
}
ENCOUNTER_CLASS_CATEGORIES = ["ambulatory", "emergency", "hospice", "inpatient", "outpatient", "wellness"]

PATIENT_FEATURE_COLUMNS = [
    "marital_m", "marital_s", "race_asian", "race_black", "race_hawaiian", "race_other",
    "race_white", "ethnicity_hispanic", "ethnicity_nonhispanic", "gender_f", "gender_m", "income"]
ENCOUNTER_FEATURE_COLUMNS = [
    "base_encounter_cost", "total_claim_cost", "payer_coverage", "enc_length",
    "encounterclass_ambulatory", "encounterclass_emergency", "encounterclass_hospice",
    "encounterclass_inpatient", "encounterclass_outpatient", "encounterclass_wellness"]
AGE_FEATURE_COLUMNS = ["age_at_encounter"]



def _dummy_name(column: str, value) -> str:
    return f"{column}_{re.sub(r'[^0-9a-z]+', '_', str(value).lower()).strip('_')}"


def dummy(col: str, value) -> "F.Column":
    """1 when the column equals ``value`` exactly, else 0 (NULL gives 0)."""
    return F.coalesce((F.col(col) == F.lit(value)).cast("long"), F.lit(0).cast("long"))


def one_hot(df: DataFrame, columns: Sequence[str], categories: dict | None = None) -> DataFrame:
    """Replace each column with 0/1 ``long`` columns named ``<column>_<value>``
    (lower case), one per category in value order. NULL or an unlisted value
    gives 0 in every column of its group.

    Without ``categories`` they are the observed values, found by a
    distributed distinct; only the values that become columns reach the driver.
    """
    columns = list(columns)
    if categories is None:
        categories = {c: [r[0] for r in df.select(c).filter(F.col(c).isNotNull()).distinct().orderBy(c).collect()]
                      for c in columns}
    kept = [c for c in df.columns if c not in columns]
    used, added = set(df.columns), []
    for c in columns:
        for value in categories.get(c, []):
            name = _dummy_name(c, value)
            base, k = name, 2
            while name in used:
                name, k = f"{base}_{k}", k + 1
            used.add(name)
            added.append(dummy(c, value).alias(name))
    return df.select(*kept, *added)


def patient_features(pat: DataFrame) -> DataFrame:
    """Id, birth date, income and the fixed case-sensitive dummies of marital
    status, race, ethnicity and gender; distinct rows, NULL ids kept."""
    dummies = [dummy(c, v).alias(_dummy_name(c, v)) for c, values in PATIENT_CATEGORIES.items()
               for v in values]
    return pat.select("id", "birthdate", "income", *dummies).distinct()


def encounter_features(enc: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Encounter and patient id, the three costs, length in whole seconds and
    six case-sensitive class dummies; distinct rows. ``carry`` names extra
    columns kept in front (for example the month a row landed in)."""
    return enc.select(
        *carry,
        F.col("id").alias("encounter_id"), F.col("patient").alias("patient_id"),
        "base_encounter_cost", "total_claim_cost", "payer_coverage",
        seconds_between("stop", "start").cast("long").alias("enc_length"),
        *[dummy("encounterclass", v).alias(f"encounterclass_{v}") for v in ENCOUNTER_CLASS_CATEGORIES],
    ).distinct()


def age_at_encounter(enc: DataFrame, pat: DataFrame) -> DataFrame:
    """Age in years (days / 365.25) of the patient at each encounter's UTC start
    date. Patients are reduced to distinct (id, birthdate) before the join."""
    births = pat.filter(F.col("id").isNotNull()).select("id", "birthdate").distinct()
    e = enc.filter(F.col("patient").isNotNull()).select(F.col("id").alias("encounter_id"), "patient", "start")
    joined = e.join(births, e["patient"] == births["id"], "inner")
    age = (F.datediff(utc_date("start"), F.col("birthdate")).cast("double") / F.lit(365.25))
    return joined.select("encounter_id", F.col("patient").alias("patient_id"),
                         age.alias("age_at_encounter")).distinct()


def validate_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a feature table into accepted rows and quarantined rows.

    A key is accepted when it is non-NULL and all its rows are equal; the
    accepted table holds that single row. Quarantined rows carry ``reason``
    'null_key' or 'duplicate_key' (the distinct differing rows of the key).
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    key_null = None
    for k in keys:
        cond = F.col(k).isNull()
        key_null = cond if key_null is None else (key_null | cond)
    keyed = df.filter(~key_null)
    row = F.struct(*others)
    per_key = keyed.groupBy(*keys).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    single = per_key.filter(F.col("__lo").eqNullSafe(F.col("__hi")))
    accepted = single.select(*keys, *[F.col(f"__lo.{c}").alias(c) for c in others]).select(*df.columns)
    conflicting = per_key.filter(~F.col("__lo").eqNullSafe(F.col("__hi"))).select(*keys)
    rejected = (df.filter(key_null).distinct().withColumn("reason", F.lit("null_key"))
                .unionByName(keyed.distinct().join(conflicting, on=keys, how="left_semi")
                             .withColumn("reason", F.lit("duplicate_key"))))
    return accepted, rejected


def feature_table_create(df: DataFrame, keys: Sequence[str], path: str,
                         reject_path: str | None = None) -> DataFrame:
    """Validate the key, write rejects with their reason, write the accepted
    rows as the keyed table at ``path`` and return the table as written."""
    accepted, rejected = validate_keys(df, keys)
    if reject_path:
        rejected.write.mode("errorifexists").parquet(reject_path)
    accepted.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def feature_upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge by key: rows of ``updates`` replace rows of ``current`` with the
    same key, new keys are added and the other current rows are kept."""
    keys = list(keys)
    kept = current.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*current.columns))


def write_upsert(spark: SparkSession, current_path: str, updates: DataFrame, keys: Sequence[str],
                 out_path: str) -> DataFrame:
    """Merge ``updates`` into the table at ``current_path`` and write the
    result to ``out_path``, which must be a new location."""
    if current_path.rstrip("/") == out_path.rstrip("/"):
        raise ValueError("a merge must write to a new location, not over its own input")
    current = spark.read.parquet(current_path)
    merged = feature_upsert(current, updates, keys)
    merged.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


@dataclass(frozen=True)
class FeatureLookup:
    """Features of one keyed table attached to a spine by a lookup column."""
    table: str
    table_key: str
    lookup_key: str
    features: tuple[str, ...] = field(default_factory=tuple)

    def to_dict(self) -> dict:
        return {"table": self.table, "table_key": self.table_key, "lookup_key": self.lookup_key,
                "features": list(self.features)}

    @staticmethod
    def from_dict(d: dict) -> "FeatureLookup":
        return FeatureLookup(d["table"], d["table_key"], d["lookup_key"], tuple(d["features"]))


# The readmission model's three lookups: patient features by the encounter's
# patient, encounter features and age by the encounter id.
READMISSION_LOOKUPS = (
    FeatureLookup("pat_features", "id", "patient", ("income", *PATIENT_FEATURE_COLUMNS[:-1])),
    FeatureLookup("enc_features", "encounter_id", "id", tuple(ENCOUNTER_FEATURE_COLUMNS)),
    FeatureLookup("age_at_enc_features", "encounter_id", "id", tuple(AGE_FEATURE_COLUMNS)),
)

TRAINING_FEATURE_ORDER = [
    "income", "marital_m", "marital_s", "race_asian", "race_black", "race_hawaiian", "race_other",
    "race_white", "ethnicity_hispanic", "ethnicity_nonhispanic", "gender_f", "gender_m",
    "base_encounter_cost", "total_claim_cost", "payer_coverage", "enc_length",
    "encounterclass_ambulatory", "encounterclass_emergency", "encounterclass_hospice",
    "encounterclass_inpatient", "encounterclass_outpatient", "encounterclass_wellness",
    "age_at_encounter"]


def attach_features(spine: DataFrame, lookups: Sequence[FeatureLookup], tables: dict) -> DataFrame:
    """Left-join each lookup's features onto the spine; every spine row stays.

    ``tables`` maps a lookup's table name to its DataFrame, which must be
    keyed (unique, non-NULL key), so each join keeps the spine's row count.
    Only the key and the named features are read from each table.
    """
    out = spine
    for i, lk in enumerate(lookups):
        alias = f"__k{i}"
        table = tables[lk.table].select(F.col(lk.table_key).alias(alias), *lk.features)
        out = out.join(table, out[lk.lookup_key] == table[alias], "left").drop(alias)
    return out


def training_set(spine: DataFrame, lookups: Sequence[FeatureLookup], tables: dict, label: str,
                 keep: Sequence[str] = ("id",), exclude: Sequence[str] = ()) -> DataFrame:
    """The spine's kept columns, the label and every lookup feature, minus
    ``exclude``."""
    joined = attach_features(spine, lookups, tables)
    features = [f for lk in lookups for f in lk.features]
    ordered = [c for c in TRAINING_FEATURE_ORDER if c in features] + \
              [f for f in features if f not in TRAINING_FEATURE_ORDER]
    cols = [c for c in [*keep, label, *ordered] if c not in set(exclude)]
    return joined.select(*cols)


def readmission_feature_tables(enc: DataFrame, pat: DataFrame) -> dict:
    """The accepted rows of the three readmission feature tables, by name."""
    return {
        "pat_features": validate_keys(patient_features(pat), ["id"])[0],
        "enc_features": validate_keys(encounter_features(enc), ["encounter_id"])[0],
        "age_at_enc_features": validate_keys(age_at_encounter(enc, pat), ["encounter_id"])[0],
    }


# DuckDB SQL stating the same results for the feature queries.
PATIENT_FEATURES_SQL = """
SELECT DISTINCT id, birthdate, income,
  CAST(coalesce(marital = 'M', false) AS BIGINT) AS marital_m, CAST(coalesce(marital = 'S', false) AS BIGINT) AS marital_s,
  CAST(coalesce(race = 'asian', false) AS BIGINT) AS race_asian, CAST(coalesce(race = 'black', false) AS BIGINT) AS race_black,
  CAST(coalesce(race = 'hawaiian', false) AS BIGINT) AS race_hawaiian, CAST(coalesce(race = 'other', false) AS BIGINT) AS race_other,
  CAST(coalesce(race = 'white', false) AS BIGINT) AS race_white,
  CAST(coalesce(ethnicity = 'hispanic', false) AS BIGINT) AS ethnicity_hispanic,
  CAST(coalesce(ethnicity = 'nonhispanic', false) AS BIGINT) AS ethnicity_nonhispanic,
  CAST(coalesce(gender = 'F', false) AS BIGINT) AS gender_f, CAST(coalesce(gender = 'M', false) AS BIGINT) AS gender_m
FROM patients
"""

ENCOUNTER_FEATURES_SQL = """
SELECT DISTINCT id AS encounter_id, patient AS patient_id, base_encounter_cost, total_claim_cost, payer_coverage,
  CAST(floor(epoch_us(stop) / 1000000) - floor(epoch_us(start) / 1000000) AS BIGINT) AS enc_length,
  CAST(coalesce(encounterclass = 'ambulatory', false) AS BIGINT) AS encounterclass_ambulatory,
  CAST(coalesce(encounterclass = 'emergency', false) AS BIGINT) AS encounterclass_emergency,
  CAST(coalesce(encounterclass = 'hospice', false) AS BIGINT) AS encounterclass_hospice,
  CAST(coalesce(encounterclass = 'inpatient', false) AS BIGINT) AS encounterclass_inpatient,
  CAST(coalesce(encounterclass = 'outpatient', false) AS BIGINT) AS encounterclass_outpatient,
  CAST(coalesce(encounterclass = 'wellness', false) AS BIGINT) AS encounterclass_wellness
FROM encounters
"""

AGE_AT_ENCOUNTER_SQL = """
SELECT DISTINCT e.id AS encounter_id, e.patient AS patient_id,
  CAST(CAST(CAST(e.start AS TIMESTAMP) AS DATE) - p.birthdate AS DOUBLE) / 365.25 AS age_at_encounter
FROM encounters e JOIN patients p ON e.patient = p.id
"""


def accepted_sql(rows_sql: str, key: str) -> str:
    """DuckDB: the accepted rows of a feature table given by ``rows_sql``."""
    return f"""
WITH rows AS (SELECT DISTINCT * FROM ({rows_sql})),
ok AS (SELECT {key} FROM rows WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) = 1)
SELECT rows.* FROM rows JOIN ok USING ({key})
"""


FEATURE_TABLE_CREATE_SQL = accepted_sql(ENCOUNTER_FEATURES_SQL, "encounter_id")
