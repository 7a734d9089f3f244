"""Deterministic hash buckets for sampling and splitting.

Buckets depend only on the hashed values and a seed, never on partitioning
or the order rows arrive in, so a sample or split is the same on every run
and on any cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_BUCKETS = 1_000_000


def row_bucket(columns: Sequence[str], seed: int = 42, buckets: int = ROW_BUCKETS) -> Column:
    """Bucket 0..buckets-1 of a row from the 64-bit xxHash of its values."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(buckets))
