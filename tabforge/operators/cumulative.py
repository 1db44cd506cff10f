"""Running totals over a global order without funnelling all rows through one task.

A window ordered over a whole table runs in a single task.  Here the rows are
cut into ranges of the ordering column (boundaries from an approximate
quantile sketch), each range computes its own running sums in parallel, and
the totals of the ranges before it are added from a small per-range table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts for its running sums.
ROWS_PER_RANGE = 2_000_000


def range_cuts(df: DataFrame, column: str, ranges: int, shift: float = 0.0) -> list[float]:
    """Values that cut ``df`` into about ``ranges`` ranges of equally many rows; ``shift`` moves them by a share of a range."""
    shares = [(i - shift) / ranges for i in range(1, ranges + 1) if 0 < i - shift < ranges]
    return sorted(set(df.approxQuantile(column, shares, 0.1 / ranges))) if ranges > 1 else []


def in_ranges(df: DataFrame, column: str, cuts: Sequence[float], out: str = "range") -> DataFrame:
    """Add the number of the range between ``cuts`` that a value lies in, from 0."""
    if not cuts:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=column, outputCol=out).transform(df)


def running_totals(
    df: DataFrame,
    order: str,
    values: Sequence[str],
    descending: bool = True,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``cum_<v>`` (inclusive running sum of each value column) and ``position`` (1-based).

    ``df`` must hold one row per distinct, non-null ``order`` value, as after a
    ``groupBy(order)``; the result is exact.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    ranges = max(1, math.ceil(n / rows_per_range))
    sort = F.desc(order) if descending else F.asc(order)
    if ranges == 1:
        w = Window.partitionBy(F.lit(0)).orderBy(sort).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns(
            {
                **{f"cum_{v}": F.sum(v).over(w) for v in values},
                "position": F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(sort)).cast("bigint"),
            }
        )

    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(df.approxQuantile(order, probs, 1.0 / (4 * ranges))))
    splits = [-math.inf, *cuts, math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=order, outputCol="_range", handleInvalid="keep"
    ).transform(df.withColumn(order, F.col(order).cast("double")))
    bucketed = bucketed.withColumn("_range", F.col("_range").cast("int"))
    if descending:
        bucketed = bucketed.withColumn("_range", F.lit(len(splits) - 2) - F.col("_range"))

    totals = bucketed.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(v).alias(f"_tot_{v}") for v in values]
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_position"),
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    local = Window.partitionBy("_range").orderBy(sort)
    running = local.rowsBetween(Window.unboundedPreceding, 0)
    within = bucketed.withColumns(
        {
            **{f"_loc_{v}": F.sum(v).over(running) for v in values},
            "_loc_position": F.row_number().over(local),
        }
    )
    joined = within.join(F.broadcast(offsets), on="_range", how="inner")
    return joined.withColumns(
        {
            **{f"cum_{v}": F.col(f"_loc_{v}") + F.col(f"_off_{v}") for v in values},
            "position": (F.col("_loc_position") + F.col("_off_position")).cast("bigint"),
        }
    ).drop("_range", *[c for c in joined.columns if c.startswith(("_loc_", "_off_"))])
