"""Jobs that build history features and watch the model's inputs.

Each takes a session and the folder of stored tables; outputs go to the
session's shared folder unless ``out_root`` names a new place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.time import utc_instant
from careflow.operators import datasets, drift, features, history, labels
from careflow.session import work_path
from careflow.sources.tables import read_table

TRAINING_CUTOFF = "2020-01-01"


def encounter_history_features(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the history features of every accepted encounter to ``features``
    and the encounter rows without one to ``rejected``; returns the features."""
    root = (out_root or work_path(spark, "history-features")).rstrip("/")
    keys, rejected = history.history_keys(read_table(spark, base_dir, "encounters"))
    rejected.write.parquet(f"{root}/rejected")
    keys.write.parquet(f"{root}/_keys")
    rows = history.encounter_history_features(
        spark.read.parquet(f"{root}/_keys"), read_table(spark, base_dir, "conditions"),
        read_table(spark, base_dir, "medications"))
    rows.write.parquet(f"{root}/features")
    return spark.read.parquet(f"{root}/features")


def feature_drift_report(spark: SparkSession, base_dir: str, cutoff: str = TRAINING_CUTOFF) -> DataFrame:
    """Monthly drift of the readmission model's 23 inputs since the training cut-off."""
    enc, pat = read_table(spark, base_dir, "encounters"), read_table(spark, base_dir, "patients")
    spine = labels.readmission_label(enc).filter(F.col("start").isNotNull()).select("id", "patient", "start")
    rows = features.attach_features(spine, features.READMISSION_LOOKUPS, features.readmission_feature_tables(enc, pat))
    return drift.feature_drift(rows, features.TRAINING_FEATURE_ORDER, utc_instant(cutoff))


# DuckDB SQL stating the same report: both distributions at every value that occurs.
FEATURE_DRIFT_SQL = f"""
WITH spine AS (SELECT id, patient, start FROM ({labels.READMISSION_LABEL_SQL}) WHERE start IS NOT NULL),
pf AS ({datasets._PF}), ef AS ({datasets.FEATURE_TABLE_CREATE_SQL}), af AS ({datasets._AF}),
attached AS (SELECT s.start, {datasets._PAT_COLS}, {datasets._ENC_COLS}, af.age_at_encounter FROM spine s
             LEFT JOIN pf ON s.patient = pf.id LEFT JOIN ef ON s.id = ef.encounter_id
             LEFT JOIN af ON s.id = af.encounter_id),
numbers AS (SELECT CASE WHEN start >= TIMESTAMP '{TRAINING_CUTOFF}' THEN date_trunc('month', start) END AS month,
                   COLUMNS(* EXCLUDE start)::DOUBLE FROM attached),
long AS (FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE month)))),
months AS (SELECT month, feature, count(*) AS rows, avg((value IS NULL)::INT) AS missing FROM long
           WHERE month IS NOT NULL GROUP BY 1, 2),
counts AS (SELECT month, feature, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2, 3),
points AS (SELECT DISTINCT feature, value FROM counts),
shares AS (
  SELECT g.month, p.feature,
         sum(m.n) OVER w / sum(m.n) OVER (PARTITION BY g.month, p.feature) AS here,
         sum(t.n) OVER w / sum(t.n) OVER (PARTITION BY g.month, p.feature) AS trained
  FROM points p JOIN months g ON g.feature = p.feature
  LEFT JOIN counts m ON m.month = g.month AND m.feature = p.feature AND m.value = p.value
  LEFT JOIN counts t ON t.month IS NULL AND t.feature = p.feature AND t.value = p.value
  WINDOW w AS (PARTITION BY g.month, p.feature ORDER BY p.value)),
apart AS (SELECT month, feature, CASE WHEN count(here) > 0 AND count(trained) > 0
                 THEN max(abs(coalesce(here, 0) - coalesce(trained, 0))) END AS drift FROM shares GROUP BY 1, 2)
SELECT month, feature, rows, missing, drift FROM months LEFT JOIN apart USING (month, feature)
"""
