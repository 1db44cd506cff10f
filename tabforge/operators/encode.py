"""Encodings that need whole-table statistics: group-mean fill and frequency ranks.

Both compute a small lookup table with one aggregation (partial aggregation
absorbs hot keys on the map side) and join it back with ``join_lookup``,
which broadcasts the lookup only after checking its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.numeric import nan_to_null
from tabforge.operators.profile import rank_by_count
from tabforge.session import join_lookup


def _q(name: str):
    return F.col(f"`{name}`")


def group_means(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], prefix: str = "mean_"
) -> DataFrame:
    """One row per key combination without null keys: ``rows`` and the mean of each measure.

    Null and NaN values are left out of each mean; a group without any present
    value gets a null mean.  Means come from exact fixed-point sums, so they
    do not depend on how the rows are partitioned.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & _q(k).isNotNull()
    return (
        df.where(cond)
        .groupBy(*[_q(k) for k in keys])
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.avg(nan_to_null(_q(m))).alias(f"{prefix}{m}") for m in measures],
        )
    )


def impute_group_mean(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Fill missing (null or NaN) measures with the mean of their key group.

    Present values never change.  Rows with a null key are not filled (their
    NaN still becomes null), and a group without present values stays null.
    """
    return fill_from_means(df, group_means(df, keys, measures, prefix="_fill_").drop("rows"), keys, measures)


def fill_from_means(df: DataFrame, means: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Fill missing measures from a table of ``keys`` and one ``_fill_`` column per measure."""
    joined = join_lookup(df, means, on=list(keys), how="left")
    filled = {m: F.coalesce(nan_to_null(_q(m)), F.col(f"_fill_{m}")) for m in measures}
    return joined.withColumns(filled).drop(*[f"_fill_{m}" for m in measures])


def frequency_rank_codes(df: DataFrame, column: str, code: str = "code") -> DataFrame:
    """Lookup ``(column, code)``: the 0-based rank of each non-null value by falling count,
    ties by value in ascending code-point order."""
    counts = df.where(_q(column).isNotNull()).groupBy(_q(column)).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(_q(column), (rank_by_count(counts, "_n", column) - 1).cast("int").alias(code))


def frequency_rank_encode(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) the 0-based frequency rank of ``column``; null stays null."""
    target = out or column
    codes = frequency_rank_codes(df, column, code="_code")
    joined = join_lookup(df, codes, on=[column], how="left")
    if target == column:
        return joined.withColumn(column, F.col("_code")).drop("_code")
    return joined.withColumnRenamed("_code", target)
