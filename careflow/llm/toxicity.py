"""Toxicity of texts, learnt from confirmed toxic examples and unlabelled text.

Nobody has to confirm that a text is harmless: the classifier sees positive
examples and a plain sample of the corpus, which holds toxic texts too. The
risk of calling unlabelled text toxic, less the share that its hidden toxic
texts cause, estimates the risk on harmless text. Where that estimate falls
below zero the model has begun to learn single documents by heart, and the
step goes back instead (non-negative positive-unlabelled learning, Kiryo et
al. 2017). The share of toxic texts, the class prior, is an input.

Features are words and the beginnings of words, so that inflected and joined
forms of a term count together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.hashing import WORDS_AND_SYMBOLS, word_hashes
from careflow.sources.tables import read_table

TOXIC_SCORE = 0.5
_BEGINNINGS = (3, 4, 5, 6, 7)  # bytes


@dataclass(frozen=True)
class Settings:
    """Training settings. ``max_positive`` and ``max_unlabelled`` bound the texts
    used: the ones with the smallest hashed ids, so the same on every run.
    ``min_evidence`` and ``min_lift`` choose the terms that the model may use:
    the logarithm of a term's share among positive texts over its share among
    unlabelled ones, and that number times the positive texts that hold it."""

    features: int = 1 << 20
    max_positive: int = 4_000
    max_unlabelled: int = 12_000
    min_evidence: float = 20.0
    min_lift: float = 1.0
    passes: int = 20
    batch: int = 256
    rate: float = 0.3


def text_terms(text: str, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers of a text and their damped counts, scaled to one length."""
    hashes = word_hashes(text.lower(), WORDS_AND_SYMBOLS, _BEGINNINGS)
    index, count = np.unique((hashes % np.uint64(features - 1)).astype(np.int32) + np.int32(1), return_counts=True)
    value = np.log1p(count)
    return index, (4 * value / max(np.sqrt(np.square(value).sum()), 1e-9)).astype(np.float32)


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class TermRows:
    """Sparse rows of terms, each with a constant term 0."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]]):
        self.rows = [(np.append(i, np.int32(0)), np.append(v, np.float32(1))) for i, v in rows]

    def __len__(self) -> int:
        return len(self.rows)

    def scaled(self, scale: np.ndarray) -> TermRows:
        """Terms multiplied by their scale, without those that become zero."""
        out = TermRows([])
        for i, v in self.rows:
            used = scale[i] != 0
            out.rows.append((i[used], v[used] * scale[i[used]]))
        return out

    def document_share(self, features: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold each term, and their smoothed share."""
        held = np.zeros(features)
        for i, _ in self.rows:
            held[i] += 1
        return held, (held + 0.5) / (len(self.rows) + 1)

    def scores(self, weights: np.ndarray, chosen: np.ndarray):
        """Scores of the chosen rows, and a function from their gradients to the weights' gradient."""
        rows = [self.rows[k] for k in chosen]
        sizes = np.array([len(i) for i, _ in rows])
        index, value = (np.concatenate(x) for x in zip(*rows, strict=True))
        score = np.add.reduceat(weights[index] * value, np.cumsum(sizes) - sizes)
        return score, lambda g: np.bincount(index, np.repeat(g, sizes) * value, len(weights))


def fit(positive: TermRows, unlabelled: TermRows, prior: float, s: Settings) -> np.ndarray:
    """Weights by term number; term 0 is the constant. Without any positive or
    unlabelled text nothing is learnt and every score stays at the prior."""
    start = np.zeros(s.features)
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    start[0] = np.log(prior / (1 - prior))
    if not len(positive) or not len(unlabelled):
        return start
    held, share = positive.document_share(s.features)
    lift = np.log(share / unlabelled.document_share(s.features)[1])
    scale = np.where((lift > s.min_lift) & (lift * held > s.min_evidence), lift, 0.0)
    scale[0] = 1.0
    positive, unlabelled = positive.scaled(scale), unlabelled.scaled(scale)
    weights, squares = start, np.full(s.features, 1e-6)
    draw = np.random.default_rng(0)
    batches = -(-len(unlabelled) // s.batch)
    some = max(16, len(positive) // batches)
    for _ in range(s.passes):
        shuffled = draw.permutation(len(unlabelled))
        for b in range(batches):
            u, u_gradient = unlabelled.scores(weights, shuffled[b::batches])
            p, p_gradient = positive.scores(weights, draw.integers(0, len(positive), some))
            harmless_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
            if harmless_risk >= 0:
                gradient = u_gradient(probability(u) / len(u)) - p_gradient(np.full(some, prior / some))
            else:
                gradient = p_gradient(prior * probability(p) / some) - u_gradient(probability(u) / len(u))
            moved = np.flatnonzero(gradient)
            squares[moved] += np.square(gradient[moved])
            weights[moved] -= s.rate * gradient[moved] / np.sqrt(squares[moved])
    return weights * scale


def in_holdout(id_col: Column) -> Column:
    """True for the fifth of ids that training never sees (NULL ids are in it)."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train_toxicity(docs: DataFrame, positive_ids: DataFrame, prior: float, settings: Settings = Settings(),
                   id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Weights learnt from the texts of ``positive_ids`` and a sample of all ``docs``.

    Terms are found where the texts are; one task, which can be rerun, fits the
    model to the bounded sample.
    """
    s = settings

    def sample(rows: DataFrame, limit: int, positive: bool) -> DataFrame:
        ids = rows.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")).distinct()
        chosen = ids.orderBy(F.xxhash64("id"), "id").limit(limit)
        return chosen.select("id", F.lit(positive).alias("positive"))

    both = sample(positive_ids, s.max_positive, True).unionByName(sample(docs, s.max_unlabelled, False))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(
        F.broadcast(both), "id")  # at most max_positive + max_unlabelled small rows

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_terms(t, s.features) for t in batch["text"]]
            yield pd.DataFrame({"place": batch["place"], "positive": batch["positive"],
                                "term": [i.tobytes() for i, _ in found], "value": [v.tobytes() for _, v in found]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: dict[bool, list] = {True: [], False: []}
        for b in batches:
            for positive, i, v in zip(b["positive"], b["term"], b["value"], strict=True):
                rows[bool(positive)].append((np.frombuffer(i, np.int32), np.frombuffer(v, np.float32)))
        w = fit(TermRows(rows[True]), TermRows(rows[False]), prior, s)
        used = np.flatnonzero(w)
        yield pd.DataFrame({"term": used, "weight": w[used]})

    found = texts.select(F.xxhash64("id").alias("place"), "positive", "text").mapInPandas(
        terms, "place long, positive boolean, term binary, value binary")
    learnt = found.repartition(1).sortWithinPartitions("place", "positive", "term", "value").mapInPandas(
        learn, "term long, weight double").toPandas()  # at most one row per term
    weights = np.zeros(s.features)
    weights[learnt["term"].to_numpy(np.int64)] = learnt["weight"]
    return weights


def toxicity_score(text: Column, weights: np.ndarray) -> Column:
    """Probability 0 to 1 that a text is toxic; NULL counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w = shared.value
        sums = [w[0] + w[i] @ v for i, v in (text_terms(t, len(w)) for t in texts)]
        return pd.Series(probability(np.array(sums, np.float64)))

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", prior: float | None = None,
                    settings: Settings = Settings(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every document, learnt outside the held-out fifth of ids.

    Returns the id column, ``held_out``, ``score`` and ``predicted`` (1 from a
    score of 0.5 on). Only ids labelled 1 teach; labels of 0 serve for nothing
    but the default class prior, the share of 1 among the labelled ids. An id
    with several labels counts as toxic if one of them is 1.

    NULL and empty texts have the score of a text without any toxic term. Without a
    positive example all scores equal the prior. Repeated rows score alike and
    a whole text counts, however long; other columns are not read; an empty
    table gives an empty one.
    """
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1) & ~in_holdout(F.col(id_col))) \
        .groupBy(id_col).agg(F.max(label_col).alias("__toxic"))
    if prior is None:
        prior = known.agg(F.avg("__toxic")).first()[0] or 0.0
    weights = train_toxicity(docs.filter(~in_holdout(F.col(id_col))), known.filter("__toxic = 1"), prior, settings,
                             id_col, text_col)
    scored = docs.select(id_col, in_holdout(F.col(id_col)).alias("held_out"),
                         toxicity_score(F.col(text_col), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
