"""Jobs for research on patient outcomes and for sharing records.

Each takes a session and the folder of stored tables.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from careflow.operators import deidentify, outcomes
from careflow.schemas import SOURCE_SCHEMAS
from careflow.session import work_path
from careflow.sources.tables import read_table


def treatment_pathways(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which drugs patients get for each diagnosis, in which order, and how often."""
    return outcomes.treatment_pathways(read_table(spark, base_dir, "medications"))


def time_to_readmission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival curves of the time until patients come back, per encounter class."""
    return outcomes.time_to_readmission(read_table(spark, base_dir, "encounters"))


def deidentified_research_export(spark: SparkSession, base_dir: str, out_root: str | None = None,
                                 secret: bytes | None = None) -> DataFrame:
    """Write all seven tables without identities to ``<out_root>/<table>`` and
    return the exported encounters.

    Pass a ``secret`` of 16 to 64 bytes to give later exports the same keys.
    Without one, a random secret is used and forgotten.
    """
    out_root = (out_root or work_path(spark, "research-export")).rstrip("/")
    tables = {name: read_table(spark, base_dir, name) for name in SOURCE_SCHEMAS}
    for name, rows in deidentify.deidentified_tables(tables, secret or secrets.token_bytes(32)).items():
        rows.write.mode("overwrite").parquet(f"{out_root}/{name}")
    return spark.read.parquet(f"{out_root}/encounters")
