"""Positions inside large groups without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.numbering import dense_number


def position_in_group(df: DataFrame, group: str, order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... inside each value of ``group``, without gaps.

    The table is numbered once by (group, order) over range partitions, so a
    group that holds a third of all rows is spread over many tasks. A group's
    rows are consecutive there; subtracting the group's first position gives
    the position inside it. ``group`` must have few distinct values (shards,
    lengths): their first positions are broadcast. It must not be NULL.
    """
    numbered = dense_number(df, [F.col(group), *order], out="__position", start=0)
    firsts = numbered.groupBy(F.col(group).alias("__group")).agg(F.min("__position").alias("__first"))
    placed = numbered.join(F.broadcast(firsts), F.col(group) == F.col("__group"))
    return placed.withColumn(out, F.col("__position") - F.col("__first")).drop(
        "__position", "__group", "__first")
