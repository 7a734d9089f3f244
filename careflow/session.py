"""Session settings and lineage cuts.

The library reads the session it is given and changes no global setting,
with one exception: when a job needs to materialise an intermediate result
and the SparkContext has no checkpoint folder yet, the folder named in the
``spark.checkpoint.dir`` setting is registered. On a cluster that setting must
name a shared, fault-tolerant folder; nothing here falls back to a local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to the advisory size instead of keeping one
    # per core: fewer, fuller tasks on a busy cluster.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "careflow",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Build a session with the settings the library is tuned for.

    Cluster jobs normally get their session from the launcher; this helper is
    for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering the configured one.

    Raises when neither the SparkContext nor ``spark.checkpoint.dir`` names a
    folder: writing checkpoints to a machine-local folder would not survive
    the loss of an executor on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "(for example on HDFS or object storage) before running this job.")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it reliably and cut its lineage.

    Used where a later step must see exactly the rows an earlier step saw, for
    example numbering rows after a sampled range partitioning, or returning
    rows that were appended to a table the same job re-reads.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's own intermediate or output tables, inside the
    session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/careflow-work/{name}-{uuid.uuid4().hex}"
