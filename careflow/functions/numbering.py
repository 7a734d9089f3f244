"""Dense 1..N numbering of a whole table without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the table is range-partitioned and sorted on the numbering key, each row
is tagged with its partition and position inside the partition
(``monotonically_increasing_id`` keeps the partition index in its upper 31
bits and the row's position in the lower 33), and the tagged table is
materialised once so the sampled range boundaries cannot change between the
passes. A tiny table of per-partition counts (one row per partition, so its
size is bounded by the partition count, not the data) gives each partition its
starting offset.

When the order is total, the ids depend only on the data: the same input
numbered under any partitioning gets the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.session import materialize

_LOW_BITS = (1 << 33) - 1


def dense_number(df: DataFrame, order: Sequence[Column], out: str = "row_id",
                 start: int = 1) -> DataFrame:
    """Return ``df`` with ``out`` = position start..start+N-1 in ``order``."""
    tagged = materialize(df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("__part", F.shiftright("__mid", 33)).withColumn(
        "__local", F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded table, so one task and a broadcast are safe.
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), on="__part", how="inner")
    numbered = numbered.withColumn(out, (F.col("__offset") + F.col("__local") + F.lit(start)).cast("long"))
    return numbered.drop("__mid", "__part", "__local", "__offset")
