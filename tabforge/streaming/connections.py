"""Streaming connection jobs: running class counts and scoring with a pre-trained model."""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.features import with_vector
from tabforge.operators.models import probability_of
from tabforge.plans.jobs import logistic_run
from tabforge.presets import DEFAULT_SEED
from tabforge.session import scratch_path
from tabforge.sources.connection_lines import connection_line_errors, parse_connection_lines
from tabforge.streaming.common import (
    read_batches,
    read_table_stream,
    run_until_caught_up,
    write_batch,
)


def count_classes(stream: DataFrame, counts: str, errors: str, checkpoint: str) -> None:
    """Per micro-batch: class counts of valid lines, one count of invalid lines, and the
    invalid lines themselves with their reason.

    Counts are kept per batch and summed on read, so no streaming state is
    needed and a replayed batch replaces its own partial counts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = parse_connection_lines(batch).select("cls", F.lit(True).alias("valid"))
        bad = connection_line_errors(batch)
        write_batch(bad, errors, batch_id)
        partial = valid.unionByName(bad.select(F.lit(None).cast("string").alias("cls"), F.lit(False).alias("valid")))
        write_batch(partial.groupBy("cls", "valid").agg(F.count(F.lit(1)).alias("n")), counts, batch_id)

    run_until_caught_up(stream, checkpoint, handler=handle)


def connection_stream_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running line counts per class over the stream of connection lines, with invalid lines counted."""
    source = read_table_stream(spark, tables_dir, "connection_lines")
    work = scratch_path(spark, "connection-counts")
    counts = os.path.join(work, "counts")
    count_classes(
        source, counts, os.path.join(work, "errors"), os.path.join(work, "checkpoint")
    )
    return read_batches(spark, counts).groupBy("cls", "valid").agg(F.sum("n").cast("bigint").alias("n"))


def save_run(run, folder: str) -> None:
    """Save a fitted logistic run's model and tuned cut-off under ``folder`` (which must not exist)."""
    spark = run.scored.sparkSession
    run.model.write().save(os.path.join(folder, "model"))
    spark.createDataFrame([(run.threshold,)], "best_threshold double").write.parquet(os.path.join(folder, "threshold"))


def save_scoring_model(spark: SparkSession, tables_dir: str, folder: str, seed: int = DEFAULT_SEED) -> None:
    """Fit the logistic job on the whole table as a batch and save its model and tuned cut-off.

    ``folder`` must not exist yet; nothing already there is replaced.
    """
    save_run(logistic_run(spark, tables_dir, seed), folder)


def score_stream(stream: DataFrame, model_folder: str, scores: str, errors: str, checkpoint: str) -> None:
    """Score valid arriving lines with the saved model; flag anomalies at the saved cut-off."""
    spark = stream.sparkSession
    model = LogisticRegressionModel.load(os.path.join(model_folder, "model"))
    threshold = spark.read.parquet(os.path.join(model_folder, "threshold")).first()["best_threshold"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(connection_line_errors(batch), errors, batch_id)
        examples = with_vector(parse_connection_lines(batch), "features", "vector")
        scored = model.transform(examples).withColumn("probability", probability_of("probability", 1))
        write_batch(
            scored.select(
                "line_no",
                "probability",
                (F.col("probability") >= F.lit(threshold)).alias("anomaly"),
            ),
            scores,
            batch_id,
        )

    run_until_caught_up(stream, checkpoint, handler=handle)


def connection_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving connection lines scored with a logistic model trained beforehand, once caught up."""
    source = read_table_stream(spark, tables_dir, "connection_lines")
    work = scratch_path(spark, "connection-scoring")
    model_folder = os.path.join(work, "model")
    save_scoring_model(spark, tables_dir, model_folder)
    scores = os.path.join(work, "scores")
    score_stream(
        source,
        model_folder,
        scores,
        os.path.join(work, "errors"),
        os.path.join(work, "checkpoint"),
    )
    return read_batches(spark, scores).select("line_no", "probability", "anomaly")
