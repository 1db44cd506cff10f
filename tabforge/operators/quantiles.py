"""Exact discrete percentiles per group without funnelling a group into one task.

``percentile_disc`` as a plain aggregate merges, for each group, one map of
value counts in a single task, so a group holding a large share of the rows
becomes one huge merge.  Here the work is spread instead:

1. rows are counted per (group, value), a distributed aggregation whose map
   side collapses repeated values;
2. the distinct values are cut into ranges by approximate quantiles of the
   value; counts per (group, range) form a small table in which the range
   holding each group's target rank is found with a running sum;
3. only the (group, value) counts inside that one range per group are
   ordered, to pick the exact value.

The result is exact; the sketch only decides how the values are cut.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import join_lookup

# Distinct (group, value) pairs small enough to order per group directly.
DIRECT_LIMIT = 2_000_000
# Distinct pairs per value range when the pairs are cut into ranges.
PAIRS_PER_RANGE = 200_000


def exact_percentile_disc(
    df: DataFrame, by: Sequence[str], value: str, p: float, out: str | None = None
) -> DataFrame:
    """``(*by, out)``: per group, the smallest value whose cumulative share of rows is at least ``p``.

    Rows with a null value are ignored.  For ``p = 0.5`` this is the lower
    median: the middle value for an odd count, the lower middle for an even one.
    """
    if not 0.0 < p <= 1.0:
        raise ValueError("p must lie in (0, 1]")
    by = list(by)
    out = out or value
    pairs = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    totals = pairs.groupBy(*by).agg(F.sum("_c").alias("_n"))
    targets = totals.select(*by, F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(p))).cast("long").alias("_k"))
    n_pairs = pairs.count()

    if n_pairs <= DIRECT_LIMIT:
        candidates = join_lookup(pairs, targets, on=by, how="inner").withColumn("_base", F.lit(0).cast("long"))
    else:
        ranges = math.ceil(n_pairs / PAIRS_PER_RANGE)
        probs = [i / ranges for i in range(1, ranges)]
        cuts = sorted(set(pairs.approxQuantile("_v", probs, 1.0 / (4 * ranges))))
        bucketed = Bucketizer(
            splits=[-math.inf, *cuts, math.inf], inputCol="_v", outputCol="_r", handleInvalid="keep"
        ).transform(pairs)
        per_range = bucketed.groupBy(*by, "_r").agg(F.sum("_c").alias("_rc"))
        w = Window.partitionBy(*by).orderBy("_r").rowsBetween(Window.unboundedPreceding, 0)
        ranked = join_lookup(per_range, targets, on=by, how="inner").withColumn("_through", F.sum("_rc").over(w))
        chosen = ranked.where(
            (F.col("_through") >= F.col("_k")) & (F.col("_through") - F.col("_rc") < F.col("_k"))
        ).select(*by, "_r", "_k", (F.col("_through") - F.col("_rc")).alias("_base"))
        candidates = join_lookup(bucketed, chosen, on=[*by, "_r"], how="inner").drop("_r")

    w = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    running = candidates.withColumn("_cum", F.col("_base") + F.sum("_c").over(w))
    return running.where(F.col("_cum") >= F.col("_k")).groupBy(*by).agg(F.min("_v").alias(out))
