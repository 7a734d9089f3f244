"""Ingest jobs over a folder of stored tables: staging, landing and extracts.

Output folders are created inside the session's shared checkpoint folder
(``careflow.session.work_path``); production runs pass their own paths to the
operators in ``careflow.operators.ingest`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careflow.operators import ingest
from careflow.schemas import CHILD_TABLES
from careflow.session import work_path
from careflow.sources.tables import read_table


def month_partitioned_encounters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encounters with their start month, written partitioned by it and read back."""
    out = work_path(spark, "encounters-by-month")
    return ingest.month_partitioned_write(read_table(spark, base_dir, "encounters"), out)


def sample_export_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 2% sample of encounters written as one headered CSV file, read back."""
    out = work_path(spark, "encounters-sample-csv")
    return ingest.sample_export_csv(read_table(spark, base_dir, "encounters"), out, fraction=0.02, seed=42)


def monthly_ingest_increment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the stored tables month by month into empty landing folders
    until nothing is left; one row per (landed month, table) with the rows
    that month's run appended. The pending months are landed in one
    catch-up pass, equal to running ``ingest_increment`` once per month."""
    root = work_path(spark, "landing")
    sources = {"encounters": ingest.with_start_month(read_table(spark, base_dir, "encounters")),
               "patients": read_table(spark, base_dir, "patients")}
    sources.update({t: read_table(spark, base_dir, t) for t in CHILD_TABLES})
    return ingest.ingest_catch_up(sources, root)


# DuckDB SQL stating the same results.
MONTH_PARTITIONED_ENCOUNTERS_SQL = """
SELECT id, CAST(start AS TIMESTAMP) AS start, CAST(stop AS TIMESTAMP) AS stop, patient, organization, provider,
       payer, encounterclass, code, description, base_encounter_cost, total_claim_cost, payer_coverage,
       reasoncode, reasondescription, date_trunc('month', CAST(start AS TIMESTAMP)) AS start_month
FROM encounters
"""

_FIRST_MONTH_COUNTS = "\n".join(
    f"  UNION ALL SELECT ef.m, '{t}', count(*) FROM {t} c JOIN enc_first ef ON c.encounter = ef.id GROUP BY ef.m"
    for t in CHILD_TABLES)

MONTHLY_INGEST_INCREMENT_SQL = f"""
WITH e AS (SELECT id, patient, date_trunc('month', CAST(start AS TIMESTAMP)) AS m FROM encounters
           WHERE start IS NOT NULL),
months AS (SELECT DISTINCT m FROM e),
enc_first AS (SELECT id, min(m) AS m FROM e WHERE id IS NOT NULL GROUP BY id),
pat_first AS (SELECT patient, min(m) AS m FROM e WHERE patient IS NOT NULL GROUP BY patient),
counts AS (
  SELECT m, 'encounters' AS t, count(*) AS n FROM e GROUP BY m
  UNION ALL SELECT pf.m, 'patients', count(*) FROM patients p JOIN pat_first pf ON p.id = pf.patient GROUP BY pf.m
{_FIRST_MONTH_COUNTS}),
names AS (SELECT * FROM (VALUES ('encounters'), ('patients'), ('conditions'), ('procedures'), ('observations'),
                                ('medications'), ('immunizations')) AS v(t))
SELECT months.m AS landed_month, names.t AS table_name, CAST(coalesce(counts.n, 0) AS BIGINT) AS rows
FROM months CROSS JOIN names LEFT JOIN counts ON counts.m = months.m AND counts.t = names.t
"""
