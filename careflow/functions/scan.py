"""Ordered scans over per-key timelines that never put one key in one task.

A window ``partitionBy(patient).orderBy(start)`` sends every row of a patient
to one task. Synthetic and real records both have placeholder patients that
hold a large share of all rows, so these helpers split each key's timeline
into buckets (for example the UTC day of the event), run the window inside
each ``(key, bucket)``, and carry state across buckets with a second window
over one summary row per ``(key, bucket)``. The results equal the plain
per-key window exactly; only the partitioning changes.

Requirements on the caller:

* key columns are non-NULL (filter first);
* the bucket is a ``long`` expression that is non-decreasing along the row
  order (NULL buckets are allowed and sort first, like NULLs in an
  ascending order);
* the row order is total within a key when the result must be
  deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_NULL_BUCKET = -(2 ** 62)


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_BUCKET, F.coalesce(bucket.cast("long"), F.lit(_NULL_BUCKET)))


def running_aggregates(df: DataFrame, keys: Sequence[str], bucket: Column,
                       order: Sequence[Column], aggs: Sequence[tuple[str, str | None, str]],
                       inclusive: bool = True, bucket_descending: bool = False) -> DataFrame:
    """Add running aggregates along each key's ordered rows.

    ``aggs`` holds ``(kind, value_column, output_column)`` with kind one of
    ``count`` (rows so far), ``sum``, ``max`` or ``min``. With
    ``inclusive=False`` the frame holds only the preceding rows. When the
    row order is descending in time, pass ``bucket_descending=True`` so the
    buckets are visited in the same direction.

    Each bucket's total is the inclusive running value on its last row, taken
    from the same window, so the carry and the rows share one shuffle of the
    input and the input plan runs once.
    """
    keys = list(keys)
    kb = keys + [_BUCKET]
    data = _with_bucket(df, bucket)
    w_rows = Window.partitionBy(*kb).orderBy(*order)
    w_in = w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    w_all = w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucket_order = F.col(_BUCKET).desc() if bucket_descending else F.col(_BUCKET).asc()
    w_out = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)

    local = data.withColumn("__last", F.lead(F.lit(1)).over(w_rows).isNull())
    prior_exprs = []
    for i, (kind, value, out) in enumerate(aggs):
        if kind == "count":
            fn = F.count(F.lit(1))
        elif kind in ("sum", "max", "min"):
            fn = getattr(F, kind)(value)
        else:
            raise ValueError(f"unknown running aggregate {kind!r}")
        local = local.withColumn(f"__l{i}", fn.over(w_in)).withColumn(f"__a{i}", fn.over(w_all))
        combine = F.sum if kind in ("count", "sum") else getattr(F, kind)
        prior_exprs.append(combine(f"__a{i}").over(w_out).alias(f"__p{i}"))

    totals = local.filter(F.col("__last")).select(*kb, *[f"__a{i}" for i in range(len(aggs))])
    prior = totals.select(*kb, *prior_exprs)
    joined = local.join(prior, on=kb, how="inner")

    for i, (kind, _value, out) in enumerate(aggs):
        loc, pri = F.col(f"__l{i}"), F.col(f"__p{i}")
        if kind == "count":
            combined = loc + F.coalesce(pri, F.lit(0))
        elif kind == "sum":
            combined = F.when(loc.isNull(), pri).when(pri.isNull(), loc).otherwise(loc + pri)
        elif kind == "max":
            combined = F.greatest(loc, pri)
        else:
            combined = F.least(loc, pri)
        joined = joined.withColumn(out, combined)
    drop = [_BUCKET, "__last"] + [f"__{p}{i}" for i in range(len(aggs)) for p in ("l", "a", "p")]
    return joined.drop(*drop)


def neighbor_values(df: DataFrame, keys: Sequence[str], bucket: Column,
                    order: Sequence[str], values: Sequence[str],
                    direction: str = "previous", prefix: str = "prev_",
                    exists_col: str | None = None) -> DataFrame:
    """Add the previous (``lag``) or next (``lead``) row's values per key.

    ``order`` names the columns of an ascending, NULLs-first row order that
    must be total within a key. Adds ``prefix + value`` for each value column
    and, when ``exists_col`` is given, a boolean telling whether a
    neighbouring row exists at all (a neighbour may exist while its value is
    NULL).

    The window runs once, inside each (key, bucket). The row each bucket hands
    to its neighbour bucket (its last row going forward, its first going
    backward) comes from a partial aggregate: the max (or min) of a struct of
    the order columns, whose ordering is the same ascending NULLs-first one.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    keys, order, values = list(keys), list(order), list(values)
    kb = keys + [_BUCKET]
    data = _with_bucket(df, bucket)
    w_in = Window.partitionBy(*kb).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    w_out = Window.partitionBy(*keys).orderBy(F.col(_BUCKET).asc())
    shift = F.lag if direction == "previous" else F.lead
    pick = F.max if direction == "previous" else F.min

    local = data.withColumn("__at_edge", shift(F.lit(1)).over(w_in).isNull())
    for v in values:
        local = local.withColumn(f"__n_{v}", shift(F.col(v)).over(w_in))

    edge_fields = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order)] + \
                  [F.col(v).alias(f"__v_{v}") for v in values]
    edges = data.groupBy(*kb).agg(pick(F.struct(*edge_fields)).alias("__edge"))
    carry = edges.select(
        *kb,
        shift(F.lit(1)).over(w_out).isNotNull().alias("__carry_exists"),
        *[shift(F.col(f"__edge.__v_{v}")).over(w_out).alias(f"__c_{v}") for v in values])
    joined = local.join(carry, on=kb, how="inner")
    at_edge = F.col("__at_edge")
    for v in values:
        joined = joined.withColumn(prefix + v, F.when(at_edge, F.col(f"__c_{v}")).otherwise(F.col(f"__n_{v}")))
    if exists_col:
        joined = joined.withColumn(exists_col, F.when(at_edge, F.col("__carry_exists")).otherwise(F.lit(True)))
    drop = [_BUCKET, "__at_edge", "__carry_exists"]
    drop += [f"__n_{v}" for v in values] + [f"__c_{v}" for v in values]
    return joined.drop(*drop)
