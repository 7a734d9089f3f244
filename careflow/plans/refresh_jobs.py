"""Batch refresh jobs: OMOP tables, keyed feature tables and the monthly run.

Every job writes whole tables and reads them back before the next step
uses them, so each step starts from a stored table rather than a long
lineage, and a lost executor only recomputes the step it was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from careflow.operators import features, ingest, labels, monitor, omop, visits
from careflow.schemas import CHILD_TABLES
from careflow.functions.time import utc_month_start
from careflow.session import work_path
from careflow.sources.tables import read_table, write_whole

OMOP_TABLES = ("all_visits", "encounter_visit_candidates", "final_visit_ids", "person",
               "observation_period", "visit_occurrence")


def omop_refresh(enc: DataFrame, pat: DataFrame, out_root: str) -> DataFrame:
    """Rebuild the six visit and OMOP tables under ``out_root`` in dependency
    order and return their row counts read back. Ids depend only on the data,
    so a rerun rewrites the same tables."""
    spark = enc.sparkSession
    root = out_root.rstrip("/")

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    all_v = write("all_visits", visits.all_visits(enc))
    write("encounter_visit_candidates", visits.encounter_visit_candidates(enc, all_v))
    final = write("final_visit_ids", visits.visit_of_encounters(enc, all_v))
    person = write("person", omop.omop_person(pat))
    write("observation_period", omop.omop_observation_period(person, enc))
    write("visit_occurrence", omop.omop_visit_occurrence(all_v, final, person))
    counts = [(name, spark.read.parquet(f"{root}/{name}").count()) for name in OMOP_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest_version(spark: SparkSession, table_root: str) -> int | None:
    """Highest ``v<N>`` folder of a versioned table, or None when it has none."""
    fs, p = _fs(spark, table_root)
    if not fs.exists(p):
        return None
    versions = [int(s.getPath().getName()[1:]) for s in fs.listStatus(p)
                if s.isDirectory() and s.getPath().getName()[:1] == "v" and s.getPath().getName()[1:].isdigit()]
    return max(versions) if versions else None


def read_feature_table(spark: SparkSession, table_root: str, schema) -> DataFrame:
    """The current version of a keyed feature table (empty when none exists)."""
    v = latest_version(spark, table_root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_root.rstrip('/')}/v{v}")


def merge_into_feature_table(spark: SparkSession, table_root: str, rows: DataFrame, keys) -> tuple:
    """Validate ``rows`` and merge the accepted ones into the current version
    as a new version, which appears only when complete; rejected rows go to a
    quarantine folder of the merge. Returns (accepted rows, rejected rows) of this merge."""
    accepted, rejected = features.validate_keys(rows, keys)
    version = (latest_version(spark, table_root) or 0) + 1
    root = table_root.rstrip("/")
    # Each attempt has a folder of its own, so a stopped one blocks nothing.
    attempt = f"{root}/_merges/v{version}-{uuid.uuid4().hex}"
    rejected.write.parquet(f"{attempt}/rejected")
    accepted.write.parquet(f"{attempt}/accepted")
    staged = spark.read.schema(rows.schema).parquet(f"{attempt}/accepted")
    current = read_feature_table(spark, table_root, rows.schema)
    write_whole(features.feature_upsert(current, staged, keys), f"{root}/v{version}")
    return staged, spark.read.schema(rejected.schema).parquet(f"{attempt}/rejected")


def feature_store_refresh(enc: DataFrame, pat: DataFrame, store_root: str) -> DataFrame:
    """Compute patient, encounter and age features, validate their keys and
    merge them into the three keyed tables of the store. Returns, per table,
    the keys written and the input rows rejected."""
    spark = enc.sparkSession
    specs = [("pat_features", features.patient_features(pat), ["id"]),
             ("enc_features", features.encounter_features(enc), ["encounter_id"]),
             ("age_at_enc_features", features.age_at_encounter(enc, pat), ["encounter_id"])]
    out = []
    for name, rows, keys in specs:
        accepted, rejected = merge_into_feature_table(spark, f"{store_root.rstrip('/')}/{name}", rows, keys)
        out.append((name, accepted.count(), rejected.count()))
    return spark.createDataFrame(out, "table_name string, accepted bigint, rejected bigint")


def store_tables(spark: SparkSession, store_root: str, schemas: dict) -> dict:
    """The current versions of the store's feature tables, by name."""
    return {name: read_feature_table(spark, f"{store_root.rstrip('/')}/{name}", schema)
            for name, schema in schemas.items()}


def incremental_feature_merge_catch_up(enc: DataFrame) -> DataFrame:
    """The encounter feature table after merging every landed month in turn.

    Month by month, a key is accepted when it has exactly one distinct
    feature row among that month's encounters, and an accepted row replaces
    the stored one. So the table ends with, per key, its row from the latest
    month in which it was accepted. Computed in one pass: one partial
    aggregate per (month, key) for acceptance and one per key for the latest
    month, never a per-month rewrite of the whole table.
    """
    rows = enc.filter(F.col("start").isNotNull()).withColumn("landed_month", utc_month_start("start"))
    feats = features.encounter_features(rows, carry=["landed_month"])
    cols = [c for c in feats.columns if c not in ("landed_month", "encounter_id")]
    row = F.struct(*cols)
    per_month = (feats.filter(F.col("encounter_id").isNotNull())
                 .groupBy("landed_month", "encounter_id")
                 .agg(F.min(row).alias("__lo"), F.max(row).alias("__hi")))
    accepted = per_month.filter(F.col("__lo").eqNullSafe(F.col("__hi")))
    latest = accepted.groupBy("encounter_id").agg(F.max(F.struct("landed_month", "__lo")).alias("__last"))
    return latest.select("encounter_id", *[F.col(f"__last.__lo.{c}").alias(c) for c in cols]) \
        .select(*features.encounter_features(enc).columns)


def merge_month_features(table_root: str, landed: DataFrame) -> None:
    """Merge the encounter features of landed months into the encounter feature table.

    ``landed`` are encounters with their ``start_month``. The table holds one
    part per month with the keys accepted in it, so a merge writes only the
    parts of the months it is given, and running an old month again changes
    nothing. Rejected rows are stored by month under ``_rejected``.
    """
    root = table_root.rstrip("/")
    rows = features.encounter_features(landed, carry=["start_month"])
    accepted, rejected = features.validate_keys(rows.filter(F.col("start_month").isNotNull()),
                                                ["start_month", "encounter_id"])
    for part, path in ((rejected, f"{root}/_rejected"), (accepted, root)):
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("start_month").parquet(path)


def read_month_features(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    """The encounter feature table: each key's row from the latest month that accepted it."""
    parts = spark.read.schema(StructType([*schema.fields, StructField("start_month", TimestampType())])).parquet(table_root)
    latest = parts.groupBy("encounter_id").agg(F.max_by(F.struct(*schema.fieldNames()), "start_month").alias("row"))
    return latest.select("row.*")


def incremental_feature_merge(enc: DataFrame, work_root: str) -> DataFrame:
    """Land encounters by UTC start month and, after each month, merge its
    features into the encounter feature table. Encounters are staged by month
    first, so each merge reads and writes only its own month. Returns the
    table after the last month."""
    spark = enc.sparkSession
    root = work_root.rstrip("/")
    staged = ingest.month_partitioned_write(enc.filter(F.col("start").isNotNull()), f"{root}/staged")
    table, schema = f"{root}/enc_features", features.encounter_features(enc).schema
    months = [r[0] for r in staged.select("start_month").distinct().orderBy("start_month").collect()]
    if not months:
        return spark.createDataFrame([], schema)
    for month in months:
        merge_month_features(table, staged.filter(F.col("start_month") == F.lit(month)))
    return read_month_features(spark, table, schema)


def monthly_refresh(spark: SparkSession, sources: dict, root: str, model, model_version: str = "current",
                    catch_up: bool = False) -> DataFrame:
    """The scheduled monthly run, as one job of stored steps.

    1. land the next month (all pending months with ``catch_up``);
    2. stream the newly landed files into the raw tables;
    3. rebuild the visit and OMOP tables from the raw tables;
    4. refresh the three feature tables from the raw tables;
    5. score the encounters that arrived since the last run;
    6. update the monthly monitoring report.
    Returns one row per step output with its row count.
    """
    from careflow.streaming import ingest as stream_ingest
    from careflow.streaming import scoring

    root = root.rstrip("/")
    landing, raw = f"{root}/landing", f"{root}/raw"
    tables = ["encounters", "patients", *CHILD_TABLES]
    if catch_up:
        landed = ingest.ingest_catch_up(sources, landing)
        landed_rows = landed.agg(F.sum("rows")).first()[0] or 0
    else:
        _, counts = ingest.ingest_increment(sources, landing, 1)
        landed_rows = sum(counts.values())
    stream_ingest.raw_stream_ingest(spark, landing, raw, f"{root}/_checkpoints/raw", tables)
    enc = stream_ingest.read_raw(spark, raw, "encounters").drop("start_month")
    pat = stream_ingest.read_raw(spark, raw, "patients")
    omop_counts = omop_refresh(enc, pat, f"{root}/omop").collect()
    store = feature_store_refresh(enc, pat, f"{root}/features").collect()
    schemas = {"pat_features": features.patient_features(pat).schema,
               "enc_features": features.encounter_features(enc).schema,
               "age_at_enc_features": features.age_at_encounter(enc, pat).schema}
    feature_tables = store_tables(spark, f"{root}/features", schemas)
    scoring.score_stream_once(spark, model, f"{landing}/encounters", ingest.landed_schema("encounters"),
                              feature_tables, f"{root}/predictions", f"{root}/_checkpoints/scoring")
    predictions = spark.read.schema("id string, prediction int").parquet(f"{root}/predictions") \
        .withColumn("model_version", F.lit(model_version))
    cohort = labels.censored_cohort(labels.readmission_label(enc), enc)
    report = monitor.model_monitoring_report(labels.monthly_encounter_volume(enc),
                                             monitor.monthly_accuracy(cohort, predictions))
    report.write.mode("overwrite").parquet(f"{root}/monitoring")
    rows = [("land", "landed_rows", int(landed_rows)),
            *[("raw", t, stream_ingest.read_raw(spark, raw, t).count()) for t in tables],
            *[("omop", r.table_name, r.rows) for r in omop_counts],
            *[("features", r.table_name, r.accepted) for r in store],
            ("score", "predictions", predictions.count()),
            ("monitor", "monitoring", spark.read.parquet(f"{root}/monitoring").count())]
    return spark.createDataFrame(rows, "step string, table_name string, rows bigint")


# Jobs over a folder of stored tables (outputs go under the checkpoint folder).
def omop_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return omop_refresh(read_table(spark, base_dir, "encounters"), read_table(spark, base_dir, "patients"),
                        work_path(spark, "omop"))


def feature_table_create_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "enc-features")
    return features.feature_table_create(features.encounter_features(read_table(spark, base_dir, "encounters")),
                                         ["encounter_id"], f"{root}/table", f"{root}/rejected")


def feature_store_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_store_refresh(read_table(spark, base_dir, "encounters"), read_table(spark, base_dir, "patients"),
                                 work_path(spark, "feature-store"))


def incremental_feature_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return incremental_feature_merge(read_table(spark, base_dir, "encounters"), work_path(spark, "feature-merge"))


# DuckDB SQL stating the same results.
_OP = """op AS (
  SELECT p.person_id FROM person p
  JOIN (SELECT DISTINCT patient FROM encounters WHERE patient IS NOT NULL) s ON p.person_source_value = s.patient)"""

OMOP_REFRESH_SQL = "WITH " + omop._VISIT_OCCURRENCE + ",\n" + _OP + """
SELECT 'all_visits' AS table_name, count(*) AS rows FROM all_visits
UNION ALL SELECT 'encounter_visit_candidates', count(*) FROM candidates
UNION ALL SELECT 'final_visit_ids', count(*) FROM final_ids
UNION ALL SELECT 'person', count(*) FROM person
UNION ALL SELECT 'observation_period', count(*) FROM op
UNION ALL SELECT 'visit_occurrence', count(*) FROM visit_occurrence
"""


def _store_counts_sql(name: str, rows_sql: str, key: str) -> str:
    return f"""SELECT '{name}' AS table_name,
  (SELECT count(*) FROM (SELECT {key} FROM ({rows_sql}) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) = 1))
    AS accepted,
  (SELECT count(*) FROM ({rows_sql})) -
  (SELECT count(*) FROM (SELECT {key} FROM ({rows_sql}) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) = 1))
    AS rejected"""


FEATURE_STORE_REFRESH_SQL = "\nUNION ALL\n".join([
    _store_counts_sql("pat_features", features.PATIENT_FEATURES_SQL, "id"),
    _store_counts_sql("enc_features", features.ENCOUNTER_FEATURES_SQL, "encounter_id"),
    _store_counts_sql("age_at_enc_features", features.AGE_AT_ENCOUNTER_SQL, "encounter_id")])

INCREMENTAL_FEATURE_MERGE_SQL = """
WITH f AS (
  SELECT DISTINCT date_trunc('month', CAST(start AS TIMESTAMP)) AS m, id AS encounter_id, patient AS patient_id,
    base_encounter_cost, total_claim_cost, payer_coverage,
    CAST(floor(epoch_us(stop) / 1000000) - floor(epoch_us(start) / 1000000) AS BIGINT) AS enc_length,
    CAST(coalesce(encounterclass = 'ambulatory', false) AS BIGINT) AS encounterclass_ambulatory,
    CAST(coalesce(encounterclass = 'emergency', false) AS BIGINT) AS encounterclass_emergency,
    CAST(coalesce(encounterclass = 'hospice', false) AS BIGINT) AS encounterclass_hospice,
    CAST(coalesce(encounterclass = 'inpatient', false) AS BIGINT) AS encounterclass_inpatient,
    CAST(coalesce(encounterclass = 'outpatient', false) AS BIGINT) AS encounterclass_outpatient,
    CAST(coalesce(encounterclass = 'wellness', false) AS BIGINT) AS encounterclass_wellness
  FROM encounters WHERE start IS NOT NULL),
ok AS (SELECT m, encounter_id FROM f WHERE encounter_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 1),
acc AS (SELECT f.* FROM f JOIN ok USING (m, encounter_id)),
last AS (SELECT encounter_id, max(m) AS m FROM acc GROUP BY 1)
SELECT acc.* EXCLUDE (m) FROM acc JOIN last USING (encounter_id, m)
"""
