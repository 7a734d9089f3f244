"""Read stored Parquet tables by name, and write tables that appear whole."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def write_whole(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet to the new folder ``path``, which appears only
    once it is complete, and return the path.

    The rows go to a hidden folder beside it, which is renamed at the end. A
    stop before that leaves nothing that a reader or stream would see. The
    file system must rename folders in one step, as HDFS does.
    """
    path = path.rstrip("/")
    parent, name = path.rsplit("/", 1)
    hidden = f"{parent}/_incoming-{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(hidden)
    sc = df.sparkSession.sparkContext
    source, target = sc._jvm.org.apache.hadoop.fs.Path(hidden), sc._jvm.org.apache.hadoop.fs.Path(path)
    files = source.getFileSystem(sc._jsc.hadoopConfiguration())
    if files.exists(target) or not files.rename(source, target):
        raise FileExistsError(path)
    return path
