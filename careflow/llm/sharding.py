"""Shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the shard count alone: there is no
table of ring positions to store or ship. When shards are appended, a row
either stays or moves into one of the new shards, and only the necessary
fraction moves (1/9 of the rows from 8 to 9 shards).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.numbering import position_in_group
from careflow.session import materialize
from careflow.sources.tables import read_table

_MULTIPLIER = np.uint64(2862933555777941757)  # the method's published generator constant


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard 0..shards-1 of each unsigned 64-bit key, all keys at once."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    jumping = np.arange(len(state))
    while len(jumping):
        state[jumping] = state[jumping] * _MULTIPLIER + np.uint64(1)
        spread = (state[jumping] >> np.uint64(33)).astype(np.float64) + 1.0
        target = ((shard[jumping] + 1) * (float(1 << 31) / spread)).astype(np.int64)
        inside = target < shards
        jumping = jumping[inside]
        shard[jumping] = target[inside]
    return shard


def assign_shards(df: DataFrame, key: str, shards: int, out: str = "shard") -> DataFrame:
    """Add the int column ``out``: the shard of each row by its ``key`` column.

    Rows with equal keys share a shard; all NULL keys count as one key. Every
    other column is kept, except that an existing column ``out`` is replaced.
    An empty table stays empty.
    """
    @F.pandas_udf("int")
    def shard_of(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards))

    return df.withColumn(out, shard_of(F.xxhash64(F.col(key))))


def write_shards(df: DataFrame, path: str, key: str, shards: int, files_per_shard: int = 1) -> None:
    """Write ``df`` to a new folder ``path`` with one subfolder ``shard=N`` per
    shard, each dealt over ``files_per_shard`` files by a hash of all columns."""
    sharded = assign_shards(df, key, shards)
    dealt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_shard))
    sharded.repartition(shards * files_per_shard, "shard", dealt).write.partitionBy("shard").parquet(path)


def shard_layout(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document goes: shard, slot inside the shard, and the shard it
    would have with one shard more.

    One row per input row, repeated rows included. A NULL text has size 1 and
    the checksum of an empty text. Other columns of ``docs`` are not read.
    """
    data = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = docs.select(F.col(id_col), (F.octet_length(data) + 1).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"), F.lit("key").alias("law"))
    rows = assign_shards(assign_shards(rows, id_col, shards), id_col, shards + 1, out="grown_shard")
    placed = position_in_group(materialize(rows), "shard", [F.col(id_col), F.col("text_crc32")], "slot")
    return placed.select(id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over eight shards."""
    return shard_layout(read_table(spark, folder, "documents"), shards=8)
