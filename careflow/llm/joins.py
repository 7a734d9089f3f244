"""Stored intermediate tables, and joins of whole texts with short lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.session import work_path

BROADCAST_BYTES = 16 << 20


def small_side(stored: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its measured size allows it.

    Texts then stay where they are. A larger table is returned as it is, and
    the join shuffles both sides; the result is the same. ``stored`` must be
    materialised, because measuring reads it.
    """
    width = sum((F.coalesce(F.octet_length(c), F.lit(0)) if kind in ("string", "binary")
                 else F.greatest(F.size(c), F.lit(0)) * 8 if kind.startswith("array") else F.lit(8)
                 for c, kind in stored.dtypes), F.lit(16))
    size = stored.agg(F.sum(width.cast("long"))).first()[0] or 0
    return F.broadcast(stored) if size <= limit else stored


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the job's shared folder and read it back.

    For tables that a loop builds on again and again: unlike a checkpoint, the
    table read back carries nothing of the plan that made it, so the driver's
    memory does not grow with the number of passes.
    """
    path = work_path(df.sparkSession, "pass")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_group_totals(rows: DataFrame, group: str, value: str, total: str, most: int = 500_000) -> DataFrame:
    """Add the sum of ``value`` over all rows with an equal ``group`` (NULL
    equals NULL). ``rows`` must be stored, because they are read several times.

    Groups with more than one in ``most`` of all rows are at most ``most`` by
    number and are broadcast; what is left to shuffle has no large group.
    """
    name = F.col(group).alias("__group")
    sums = stored(rows.groupBy(name).agg(F.sum(value).alias(total), F.count(F.lit(1)).alias("__rows")))
    hot = F.col("__rows") * most > rows.count()
    parts = []
    for some, others in ((F.broadcast(sums.filter(hot)), None), (sums.filter(~hot), F.broadcast(sums.filter(hot)))):
        left = rows if others is None else rows.join(others, F.col(group).eqNullSafe(F.col("__group")), "left_anti")
        parts.append(left.join(some, F.col(group).eqNullSafe(F.col("__group"))).drop("__group", "__rows"))
    return parts[0].unionByName(parts[1])
