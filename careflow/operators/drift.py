"""How far the inputs of a model have moved from the data it was trained on.

The drift of a feature is the largest distance between two cumulative
distributions (Kolmogorov-Smirnov). A month's distribution only steps at the
month's own values, so the largest distance lies at or just below one of them.
Each of these values therefore looks up two numbers, the training side's share
up to it and the share just below it; a month never meets the training values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.scan import running_aggregates
from careflow.functions.time import utc_month_start


def feature_drift(rows: DataFrame, features: Sequence[str], cutoff, time_col: str = "start") -> DataFrame:
    """Per month from ``cutoff`` on and feature: rows, share of missing values
    and drift against all rows before ``cutoff``.

    Drift lies between 0 and 1, and is NULL when either side has no value.
    Equal values are counted before anything is compared; running counts are
    split by value range, so a feature with many values spans many tasks.
    """
    month = F.when(F.col(time_col) >= cutoff, utc_month_start(time_col))
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                for f in features]))
    counts = (rows.filter(F.col(time_col).isNotNull()).select(month.alias("month"), values)
              .groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("n")))
    monthly, known = counts.filter(F.col("month").isNotNull()), counts.filter(F.col("value").isNotNull())

    span, order = F.floor("value"), [F.col("value")]
    trained = F.when(F.col("month").isNull(), F.col("n")).otherwise(0)
    by_value = known.groupBy("feature", "value").agg(F.sum(trained).alias("t"))
    training = running_aggregates(by_value, ["feature"], span, order, [("sum", "t", "t_upto")])
    here = running_aggregates(known.filter(F.col("month").isNotNull()), ["month", "feature"], span, order,
                              [("sum", "n", "m_upto")])
    totals = known.groupBy("month", "feature").agg(F.sum("n").alias("n_known"))
    t_all = totals.filter(F.col("month").isNull()).select("feature", F.col("n_known").alias("t_all"))
    m_all = totals.filter(F.col("month").isNotNull()).select("month", "feature", F.col("n_known").alias("m_all"))
    upto = F.abs(F.col("m_upto") / F.col("m_all") - F.col("t_upto") / F.col("t_all"))
    below = F.abs((F.col("m_upto") - F.col("n")) / F.col("m_all") - (F.col("t_upto") - F.col("t")) / F.col("t_all"))
    # The totals hold one row per month and feature.
    drift = (here.join(training, ["feature", "value"]).join(F.broadcast(t_all), "feature")
             .join(F.broadcast(m_all), ["month", "feature"])
             .groupBy("month", "feature").agg(F.max(F.greatest(upto, below)).alias("drift")))
    shares = monthly.groupBy("month", "feature").agg(
        F.sum("n").alias("rows"),
        (F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("missing"))
    return shares.join(drift, ["month", "feature"], "left").select("month", "feature", "rows", "missing", "drift")
