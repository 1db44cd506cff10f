"""Reproducible train/test assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_unit_interval(seed: int, key: Column | str) -> Column:
    """Number in [0, 1) from the MD5 digest of ``"<seed>:<key>"`` (first 8 hex digits / 2^32).

    It depends only on the seed and the key, never on partitioning or row order.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def keyed_split(
    df: DataFrame, key: Column | str, seed: int, train_share: float = 0.7, out: str = "split"
) -> DataFrame:
    """Add ``split`` = train when the keyed number is below ``train_share``, else test."""
    u = keyed_unit_interval(seed, key)
    return df.withColumn(out, F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")))


def seeded_split(
    df: DataFrame, seed: int, columns: Sequence[str], train_share: float = 0.7, out: str = "split"
) -> DataFrame:
    """Add ``split`` by a hash of the seed and the row's ``columns``, for tables without a key.

    The same rows fall on the same side under any partitioning, and equal rows
    always share one.
    """
    return keyed_split(df, F.xxhash64(*columns), seed, train_share, out)
