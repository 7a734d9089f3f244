"""From raw documents to packed training sequences.

``STAGES`` names the stages in order. Each takes (spark, docs, folder), reads
all that the stage before it kept, and returns a DataFrame, which is stored as
Parquet and read again for the next one. All but the last return rows of the
documents table with its columns. ``folder`` holds the labels that the quality
classifier learns from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm import exact_dedup, line_rules, near_dedup, packing, quality_model
from careflow.session import work_path
from careflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the
    labelled documents among ``docs``; without any, all are accepted."""
    weights = quality_model.train_quality(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality_model.quality_score(F.col("text"), weights) >= quality_model.KEEP_SCORE)


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and are not mostly shared lines,
    without the lines that many documents of their source share."""
    return line_rules.drop_rejected(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return near_dedup.drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2048."""
    return packing.pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", keep_by_rules),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
