"""Correction load for child rows that arrive late.

Ordinary landing takes a child table's rows once per encounter: later ones stay
behind. The correction compares whole rows. It appends what deliveries hold
beyond what has landed, each different row once, so running it again appends
nothing. Everything is done with one aggregate over equal rows in which NULL
equals NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.operators.ingest import append_batch, read_landed
from careflow.schemas import CHILD_TABLES
from careflow.session import materialize

DELIVERED = "delivered_at"


def split_deliveries(delivered: DataFrame, landed: DataFrame, enc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of known encounters that ordinary landing takes, and those it leaves behind.

    An encounter without landed child rows lands with its earliest delivery;
    all other rows are late. Both keep the delivery's columns.
    """
    def seen(rows: DataFrame, where: str, column: str = "encounter", at=F.lit(None).cast("timestamp")) -> DataFrame:
        return rows.filter(F.col(column).isNotNull()).select(
            F.col(column).alias("encounter"), at.alias("__at"),
            *[F.lit(where == place).alias(place) for place in ("__known", "__done", "__new")])

    # One aggregate says all about an encounter, so a task holds one table of encounters and not one for every question.
    seen_anywhere = seen(enc, "__known", "id").unionByName(seen(landed, "__done")).unionByName(
        seen(delivered, "__new", at=F.col(DELIVERED)))
    encounters = seen_anywhere.groupBy("encounter").agg(
        F.min("__at").alias("__first"), *[F.max(c).alias(c) for c in ("__known", "__done", "__new")])
    dated = materialize(delivered.join(encounters.filter("__known AND __new"), "encounter"))
    ordinary = ~F.col("__done") & (F.col(DELIVERED) == F.col("__first"))
    return dated.filter(ordinary).select(*delivered.columns), dated.filter(~ordinary).select(*delivered.columns)


def missing_rows(late: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct rows of ``late`` without an equal landed row. Only landed rows
    of the late rows' encounters are compared."""
    columns = landed.columns
    touched = landed.join(late.select("encounter").distinct(), "encounter", "left_semi").select(*columns)
    both = late.select(*columns, F.lit(False).alias("__landed")).unionByName(
        touched.withColumn("__landed", F.lit(True)))
    return both.groupBy(*columns).agg(F.max("__landed").alias("__landed")).filter(~F.col("__landed")).select(*columns)


def land_late_rows(deliveries: dict, enc: DataFrame, landing_root: str) -> dict:
    """Bring the landed child tables up to date with their deliveries.

    ``deliveries`` maps a child table's name to its delivered rows (the child
    columns and ``delivered_at``). Per table, the ordinary rows of encounters
    that have none and the missing late ones are appended in one batch. Returns
    the late rows appended, by table.
    """
    appended = {}
    for name, delivered in deliveries.items():
        spark = delivered.sparkSession
        landed = read_landed(spark, landing_root, name)
        ordinary, late = split_deliveries(delivered, landed, enc)
        columns = landed.columns
        # The late rows are settled before the ordinary ones land and make their encounters known.
        missing = missing_rows(late, landed.unionByName(ordinary.select(*columns))).withColumn("correction", F.lit(True))
        batch = append_batch(missing.unionByName(ordinary.select(*columns).withColumn("correction", F.lit(False))),
                             landing_root, name)
        appended[name] = batch.filter("correction").select(*columns)
    return appended


# DuckDB SQL stating the rows appended per table and encounter.
LATE_CHILD_ROWS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, encounter, count(*) AS rows FROM (
  SELECT * EXCLUDE (delivered_at) FROM new_{name} n
  WHERE encounter IN (SELECT id FROM encounters)
    AND (encounter IN (SELECT encounter FROM {name} WHERE encounter IS NOT NULL)
         OR delivered_at > (SELECT min(delivered_at) FROM new_{name} f WHERE f.encounter = n.encounter))
  EXCEPT (
    SELECT * FROM {name}
    UNION ALL SELECT * EXCLUDE (delivered_at) FROM new_{name} n
    WHERE encounter IN (SELECT id FROM encounters)
      AND encounter NOT IN (SELECT encounter FROM {name} WHERE encounter IS NOT NULL)
      AND delivered_at = (SELECT min(delivered_at) FROM new_{name} f WHERE f.encounter = n.encounter)))
GROUP BY encounter""" for name in CHILD_TABLES)
