"""Table profiling: null counts, value counts, vocabularies, quantiles and cardinalities.

Every profile is one aggregation over the table (partial aggregation on the
map side, a small final merge), with several columns folded into a long
``(column_name, value)`` form first where that saves passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tabforge.functions.numeric import nan_to_null


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, rows, nulls, nans)`` for every column, from one aggregation.

    NaN is counted only in floating-point columns and never as null.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in set(columns)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_q(f.name).isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(_q(f.name))).alias(f"_x{i}"))
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"_n{i}").alias("nulls"),
                (
                    F.col(f"_x{i}")
                    if isinstance(f.dataType, (DoubleType, FloatType))
                    else F.lit(0).cast("bigint")
                ).alias("nans"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return totals.select(F.inline(entries))


def rank_by_count(counts: DataFrame, n: str, tie: str, partition: Sequence[str] = ()) -> Column:
    """1-based rank by falling count, ties by ``tie`` ascending.

    Meant for aggregated tables (one row per distinct value), never row-level data.
    """
    w = Window.partitionBy(*[F.col(p) for p in partition]).orderBy(F.desc(n), F.asc(tie))
    return F.row_number().over(w).cast("int")


def value_counts(df: DataFrame, column: str, n: str = "n") -> DataFrame:
    """``(column, n, rank)`` over non-null values, most frequent first."""
    counts = df.where(_q(column).isNotNull()).groupBy(_q(column)).agg(F.count(F.lit(1)).alias(n))
    return counts.withColumn("rank", rank_by_count(counts, n, column))


def long_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n, rank)`` for several text columns in one aggregation."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value")) for c in columns]
    )
    counts = (
        df.select(F.inline(entries))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.withColumn("rank", rank_by_count(counts, "n", "value", ["column_name"]))


def group_counts(df: DataFrame, keys: Sequence[str], n: str = "n") -> DataFrame:
    """Rows per key combination; rows with a null key are left out."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & _q(k).isNotNull()
    return df.where(cond).groupBy(*[_q(k) for k in keys]).agg(F.count(F.lit(1)).alias(n))


def pivot_counts(
    df: DataFrame, index: str, column: str, values: Sequence, prefix: str
) -> DataFrame:
    """One row per ``index`` value, one count column per listed ``column`` value; absent cells are null.

    Listing the pivot values keeps Spark from running an extra job to find them.
    """
    rows = df.where(_q(index).isNotNull() & _q(column).isin(list(values)))
    pivoted = rows.groupBy(_q(index)).pivot(column, list(values)).count()
    return pivoted.select(
        _q(index), *[F.col(f"`{v}`").cast("bigint").alias(f"{prefix}{v}") for v in values]
    )


def token_vocabulary(df: DataFrame, column: str, separators: str) -> DataFrame:
    """Distinct tokens of the distinct values of ``column`` split at the ``separators`` pattern.

    Values are de-duplicated before splitting, so the split runs once per
    distinct phrase; tokens are neither trimmed nor dropped when empty.
    """
    phrases = df.select(_q(column).alias("phrase")).where(F.col("phrase").isNotNull()).distinct()
    return phrases.select(F.explode(F.split("phrase", separators, -1)).alias("token")).distinct()


def cardinality_estimates(
    df: DataFrame, columns: Sequence[str], rsd: float = 0.01
) -> DataFrame:
    """``(column_name, rows, estimate)``: exact non-null count and HyperLogLog++ distinct estimate.

    The columns are folded into ``(column_name, value)`` pairs so each group
    updates a single sketch; sketches merge map-side, so no value list is
    ever gathered and a hot value costs nothing extra.
    """
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("v")) for c in columns]
    )
    return (
        df.select(F.inline(entries))
        .groupBy("column_name")
        .agg(
            F.count("v").alias("rows"),
            F.approx_count_distinct("v", rsd).cast("bigint").alias("estimate"),
        )
    )


def measure_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """``(measure, p, n, value)`` from Greenwald-Khanna sketches, all measures in one pass.

    Values that are null or NaN are left out; ``n`` is exact.  The rank error
    of each value is at most ``n / accuracy``.  A measure without any present
    value gives no rows.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = []
    for i, m in enumerate(measures):
        x = nan_to_null(_q(m).cast("double"))
        aggs += [F.count(x).alias(f"_n{i}"), F.percentile_approx(x, probs, accuracy).alias(f"_v{i}")]
    entries = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.col(f"_n{i}").alias("n"), F.col(f"_v{i}").alias("vals"))
            for i, m in enumerate(measures)
        ]
    )
    per_measure = df.agg(*aggs).select(F.inline(entries)).where(F.col("n") > 0)
    return per_measure.select(
        "measure", "n", F.inline(F.arrays_zip(probs.alias("p"), F.col("vals").alias("value")))
    ).select("measure", "p", "n", "value")


def distinct_with_counts(df: DataFrame, column: str, n: str = "n") -> DataFrame:
    """Distinct non-null values of ``column`` compared exactly, with their row counts."""
    return df.where(_q(column).isNotNull()).groupBy(_q(column)).agg(F.count(F.lit(1)).alias(n))


def string_columns(df: DataFrame) -> list[str]:
    """Names of the text columns of ``df``, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
