"""Text quality by logistic regression over hashed word n-grams.

Words and runs of symbols, and pairs of them, are hashed into a fixed number
of features. The model is trained one document at a time by
follow-the-regularised-leader updates (FTRL-proximal, McMahan et al. 2013),
whose L1 term leaves most weights at zero. A score is the logistic function of
a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.hashing import WORDS_AND_SYMBOLS, windows, word_hashes
from careflow.sources.tables import read_table

KEEP_SCORE = 0.3
_SAME_WORD_TWICE = np.uint64(1)  # one feature for every immediate repetition, whatever the word


@dataclass(frozen=True)
class Settings:
    """Training settings. ``max_rows`` bounds the labelled rows used: the ones
    with the smallest hashed ids, so the same rows on every run."""

    features: int = 1 << 18
    max_rows: int = 16_000
    passes: int = 6
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0


def text_features(text: str, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text: damped counts of its words and
    word pairs, scaled to length one, and feature 0, which is always 1."""
    words = word_hashes(text.lower(), WORDS_AND_SYMBOLS)
    pairs = windows(words, 2)
    pairs[words[1:len(pairs) + 1] == words[:len(pairs)]] = _SAME_WORD_TWICE
    grams = np.concatenate((words, pairs)) % np.uint64(features - 1) + np.uint64(1)
    index, count = np.unique(grams.astype(np.int32), return_counts=True)
    value = np.log1p(count)
    value /= max(np.sqrt(np.square(value).sum()), 1e-9)
    return np.append(index, np.int32(0)), np.append(value, 1.0).astype(np.float32)


class FollowTheRegularisedLeader:
    """Logistic regression state with per-feature learning rates."""

    def __init__(self, s: Settings):
        self.s = s
        self.z = np.zeros(s.features)
        self.n = np.zeros(s.features)

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        s, z = self.s, self.z[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - s.l1, 0)
        return -shrunk / ((s.beta + np.sqrt(self.n[index])) / s.alpha + s.l2)

    def learn(self, index: np.ndarray, value: np.ndarray, label: float) -> None:
        w = self.weights(index)
        gradient = (probability(w @ value) - label) * value
        old = self.n[index]
        new = old + gradient * gradient
        self.z[index] += gradient - (np.sqrt(new) - np.sqrt(old)) / self.s.alpha * w
        self.n[index] = new


def probability(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def train(docs: DataFrame, labels: DataFrame, label_col: str, settings: Settings = Settings(),
          id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Weights of a model of ``label_col`` (0 or 1) given the text.

    Rows with a NULL id or label teach nothing; of several labels for one id
    the lowest counts. Without any usable row all weights are zero and every
    score is 0.5. Features are computed where the texts are; one task, which
    can be rerun, reads the bounded sample and makes the sequential updates.
    """
    usable = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    sample = usable.groupBy(F.col(id_col).alias("__id")).agg(F.min(label_col).cast("double").alias("__label")) \
        .withColumn("__order", F.xxhash64("__id")).orderBy("__order", "__id").limit(settings.max_rows)
    # The sample has at most max_rows small rows.
    texts = docs.select(F.col(id_col).alias("__id"), F.coalesce(F.col(text_col), F.lit("")).alias("__text")) \
        .join(F.broadcast(sample), "__id").select("__order", "__label", "__text")

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [text_features(t, settings.features) for t in batch["__text"]]
            yield pd.DataFrame({"order": batch["__order"], "label": batch["__label"],
                                "index": [i.tobytes() for i, _ in pairs], "value": [v.tobytes() for _, v in pairs]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32), y)
                for b in batches for i, v, y in zip(b["index"], b["value"], b["label"], strict=True)]
        model = FollowTheRegularisedLeader(settings)
        for _ in range(settings.passes):
            for index, value, label in rows:
                model.learn(index, value, label)
        w = model.weights()
        used = np.flatnonzero(w)
        yield pd.DataFrame({"feature": used, "weight": w[used]})

    featurised = texts.mapInPandas(featurise, "order long, label double, index binary, value binary")
    learnt = featurised.repartition(1).sortWithinPartitions("order", "index", "label").mapInPandas(
        fit, "feature long, weight double")
    found = learnt.toPandas()  # at most one row per feature
    weights = np.zeros(settings.features)
    weights[found["feature"].to_numpy(np.int64)] = found["weight"]
    return weights


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability 0 to 1 that a text has label 1; NULL counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w = shared.value
        out = [probability(w[i] @ v) for i, v in (text_features(t, len(w)) for t in texts)]
        return pd.Series(out, dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def in_holdout(id_col: Column) -> Column:
    """True for the fifth of ids that training never sees (NULL ids are in it)."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train_quality(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> np.ndarray:
    return train(docs, labels.filter(~in_holdout(F.col("doc_id"))), "quality", settings)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the holdout."""
    docs = read_table(spark, folder, "documents")
    weights = train_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
