"""Scores of the logistic model turned into probabilities that match how often lines are anomalies."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.cumulative import in_ranges, range_cuts
from tabforge.plans.jobs import logistic_run, logistic_scores
from tabforge.presets import DEFAULT_SEED
from tabforge.session import materialize, scratch_path

# Steps that one task pools.
STEPS_PER_RANGE = 1_000_000

STEP_SCHEMA = "low double, high double, pos long, n long"


def pool_violators(steps: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring steps until their means rise (``pos`` of ``n`` rows each, in order of ``low``)."""
    kept: list[list] = []
    for step in steps.sort_values("low").itertuples(index=False):
        low, high, pos, n = step.low, step.high, step.pos, step.n
        # Whole numbers compare without rounding.
        while kept and kept[-1][2] * n >= pos * kept[-1][3]:
            low, _, before, rows = kept.pop()
            pos, n = pos + before, n + rows
        kept.append([low, high, pos, n])
    return pd.DataFrame(kept, columns=["low", "high", "pos", "n"])


def fit_isotonic(counts: DataFrame, steps_per_range: int = STEPS_PER_RANGE) -> DataFrame:
    """``(low, high, value)``: the isotonic regression of 0/1 labels, one row per step.

    ``counts`` has one row per score (``threshold``) with its ``pos`` and ``neg``
    rows.  Ranges of scores are pooled side by side; where the means still fall from one
    range to the next, the ranges are cut anew, between the old cuts, and pooled again.
    """
    steps = counts.where("pos + neg > 0").select(F.col("threshold").alias("low"), F.col("threshold").alias("high"), "pos", (F.col("pos") + F.col("neg")).alias("n"))
    steps, shift = materialize(steps), 0.0
    while True:
        ranges = max(1, math.ceil(steps.count() / steps_per_range))
        cuts = range_cuts(steps, "low", ranges, shift)
        dealt = in_ranges(steps, "low", cuts)
        steps = materialize(dealt.groupBy("range").applyInPandas(pool_violators, STEP_SCHEMA))
        if ranges == 1:
            break
        step = F.struct("low", (F.col("pos") / F.col("n")).alias("value"))
        ends = in_ranges(steps, "low", cuts).groupBy("range").agg(F.min(step).alias("first"), F.max(step).alias("last"))
        falls = F.lag("last.value").over(Window.orderBy("range")) > F.col("first.value")
        if ends.select(falls.alias("falls")).where("falls").isEmpty():
            break
        shift = 0.5 - shift
    return steps.select("low", "high", (F.col("pos") / F.col("n")).alias("value"))


def calibrate(scored: DataFrame, steps: DataFrame, score: str = "probability", out: str = "calibrated") -> DataFrame:
    """Add the fitted value of each score: a straight line between steps, constant beyond the outer ones; null without steps.

    Steps have rising means that are fractions of whole row counts, so n training
    rows give fewer than 2 * n ** (2 / 3) steps, which every task can hold.
    """
    table = steps.orderBy("low").toPandas()
    knots = np.unique(np.concatenate((table[["low", "value"]].to_numpy(float), table[["high", "value"]].to_numpy(float))), axis=0)
    if not len(knots):
        return scored.withColumn(out, F.lit(None).cast("double"))
    shared = scored.sparkSession.sparkContext.broadcast(knots)

    @F.pandas_udf("double")
    def value(scores: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in scores:
            yield pd.Series(np.interp(part, shared.value[:, 0], shared.value[:, 1]))

    return scored.withColumn(out, value(score))


def calibration_errors(calibrated: DataFrame) -> DataFrame:
    """``(split, before, after)``: mean squared difference from the label of scores and of calibrated scores."""
    off = lambda c: F.avg(F.pow(F.col(c) - F.col("label"), F.lit(2.0)))
    return calibrated.groupBy("split").agg(off("probability").alias("before"), off("calibrated").alias("after"))


def anomaly_probability_calibration(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every valid line's score and the calibrated probability, fitted on the training lines.

    The fitted steps and the errors before and after are saved in the checkpoint folder.
    """
    path = scratch_path(spark, "calibration")
    fit_isotonic(logistic_run(spark, tables_dir, seed).train_counts).write.parquet(f"{path}/steps")
    scores = logistic_scores(spark, tables_dir, seed).select("line_no", "split", "label", "probability")
    calibrated = calibrate(scores, spark.read.parquet(f"{path}/steps"))
    calibration_errors(calibrated).write.parquet(f"{path}/errors")
    return calibrated
