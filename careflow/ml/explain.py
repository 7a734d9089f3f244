"""Shapley attributions of a model score, estimated by permutation sampling.

For an explained row x, a background row b and a feature order pi, the
hybrids h_0..h_d take the first j features of pi from x and the rest from b;
the score difference h_j - h_(j-1) is the contribution of feature pi[j-1].
Averaging over background rows and orders estimates each Shapley value of
v(S) = mean over b of f(x on S, b elsewhere) (Strumbelj and Kononenko, 2014).
For every (x, b, pi) the contributions add up to f(x) - f(b), so each row's
attributions sum exactly to f(x) minus the background's mean score.

The background and the orders are small and bounded (at most
100 rows by default), so they travel with the plan as literal arrays; the
explained rows, the hybrids and the model scoring are ordinary distributed
DataFrame work, and the per-(x, b, pi) differences are taken in groups of
d + 1 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BACKGROUND_ROWS = 100


def background_rows(train: DataFrame, features: Sequence[str], n: int = BACKGROUND_ROWS,
                    seed: int = 42) -> list:
    """Up to ``n`` complete training rows chosen by a seeded hash of the row
    (a fixed sample, independent of partitioning)."""
    complete = train.dropna(subset=list(features))
    key = F.xxhash64(F.lit(seed), *[F.col(f) for f in features])
    return complete.select(*features).orderBy(key, *features).limit(n).collect()


def shapley_attribution(model: PipelineModel, rows: DataFrame, features: Sequence[str], background: list,
                        id_col: str = "id", score: Column | str = "score", orders: int = 4,
                        seed: int = 42) -> DataFrame:
    """One row per explained row and feature: (id, feature, phi).

    ``score`` is the model output column to explain (for a classifier, pass
    the positive-class probability, e.g. ``vector_to_array("probability")[1]``).
    Every background row adds the features in its own ``orders`` random orders,
    half of them the reverse of the others: each pair of features then comes in
    both orders equally often, so pairwise interactions are shared exactly.
    """
    features = list(features)
    d = len(features)
    if not background:
        raise ValueError("a background of at least one row is needed")
    rng = np.random.default_rng(seed)

    def places() -> list:
        """For each order, as text, the place at which every feature is added."""
        drawn = [rng.permutation(d) for _ in range((orders + 1) // 2)]
        return [",".join(map(str, p)) for order in drawn for p in (order, d - 1 - order)]

    bg = F.array(*[F.struct(F.split(F.lit(";".join(places())), ";").alias("__orders"), *[
        F.lit(None if r[f] is None else float(r[f])).cast("double").alias(f) for f in features]) for r in background])

    # A deterministic row tag (id and feature values), so a recomputed task
    # after a lost executor tags every row exactly as before. Identical rows
    # have identical attributions and collapse into one.
    x = rows.select(F.col(id_col).alias("__id"),
                    F.xxhash64(F.col(id_col), *[F.col(f) for f in features]).alias("__row"),
                    *[F.col(f).cast("double").alias(f) for f in features]).distinct()
    expanded = (x.select("*", F.posexplode(bg).alias("__b", "__bg"))
                .select("*", F.posexplode("__bg.__orders").alias("__k", "__order"))
                .withColumn("__place", F.split("__order", ",").cast("array<int>"))
                .select("*", F.explode(F.sequence(F.lit(0), F.lit(d))).alias("__j")))
    added = F.get(F.array(*map(F.lit, features)), (F.array_position("__place", F.col("__j") - 1) - 1).cast("int"))
    hybrid = expanded.select(
        "__id", "__row", "__b", "__k", "__j", F.when(F.col("__j") > 0, added).alias("__added"),
        *[F.when(F.col("__place")[i] < F.col("__j"), F.col(f)).otherwise(F.col(f"__bg.{f}")).alias(f)
          for i, f in enumerate(features)])
    scored = model.transform(hybrid)
    score_col = F.col(score) if isinstance(score, str) else score
    s = scored.select("__id", "__row", "__b", "__k", "__j", "__added", score_col.cast("double").alias("__s"))
    w = Window.partitionBy("__row", "__b", "__k").orderBy("__j")
    diffs = s.withColumn("__delta", F.col("__s") - F.lag("__s").over(w)).filter(F.col("__j") > 0)
    return (diffs.groupBy("__row", "__id", "__added")
            .agg(F.avg("__delta").alias("phi"))
            .select(F.col("__id").alias(id_col), F.col("__added").alias("feature"), "phi"))


def attribution_summary(phis: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature, largest first."""
    return (phis.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
            .orderBy(F.col("mean_abs_phi").desc()))
