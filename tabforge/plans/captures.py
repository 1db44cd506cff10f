"""A later capture of connection lines set against the lines that the classifiers learned from."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.features import with_vector
from tabforge.operators.models import probability_of
from tabforge.plans.connections import valid_connections
from tabforge.plans.jobs import TreeRun, fitted_tree
from tabforge.presets import CONNECTION_FEATURES, DEFAULT_SEED
from tabforge.session import materialize, scratch_path
from tabforge.sources.connection_lines import connection_line_errors, parse_connection_lines
from tabforge.sources.tables import read_table

LATER_LINES = "later_connection_lines"


def save_tree(run: TreeRun, path: str) -> None:
    """Save a fitted tree with its category index and label order as one pipeline.

    In the saved pipeline a value that the fit never saw gets an index of its
    own, so new lines neither stop a job nor drop out.
    """
    categories = run.categorical_index
    categories = categories.copy({categories.handleInvalid: "keep"})
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=run.labels)
    PipelineModel([categories, run.model, decode]).save(path)


def score_lines(lines: DataFrame, model_path: str) -> DataFrame:
    """``(line_no, source_file, cls, label, predicted_label, probability)`` of the valid lines, by a saved tree."""
    pipeline = PipelineModel.load(model_path)
    labels = pipeline.stages[-1].getLabels()
    positive = labels.index("1.0") if "1.0" in labels else None
    parsed = parse_connection_lines(lines, keep=("line_no", "source_file"))
    return pipeline.transform(with_vector(parsed, "features", "vector")).select(
        "line_no", "source_file", "cls", "label", "predicted_label", probability_of("probability", positive).alias("probability")
    )


def _scored_capture(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    path = scratch_path(spark, "connection-tree")
    save_tree(fitted_tree(spark, tables_dir, seed), path)
    return score_lines(read_table(spark, tables_dir, LATER_LINES), path)


def saved_tree_scoring(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every valid line of the later capture, scored by the tree job's model after saving and loading it.

    Invalid lines are set aside with a reason in the checkpoint folder.
    """
    rejected = connection_line_errors(read_table(spark, tables_dir, LATER_LINES))
    rejected.write.parquet(scratch_path(spark, "rejected-lines"))
    return _scored_capture(spark, tables_dir, seed).drop("cls")


def attack_detection_by_class(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Share of each class of later lines that the saved tree flags, and whether it was trained on that class."""
    by_class = _scored_capture(spark, tables_dir, seed).groupBy("cls").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("predicted_label") == "1.0").alias("flagged")
    )
    learned = fitted_tree(spark, tables_dir, seed).scored.where("split = 'train'").select("cls").distinct()
    return by_class.join(learned.withColumn("known", F.lit(True)), "cls", "left").select(
        "cls", F.coalesce("known", F.lit(False)).alias("known"), "n_rows", "flagged", (F.col("flagged") / F.col("n_rows")).alias("flagged_share")
    )


def feature_drift(before: DataFrame, later: DataFrame, n_features: int = CONNECTION_FEATURES) -> DataFrame:
    """``(slot, distance, mean_before, mean_later, unseen_share)`` between two tables with ``features``.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic over all rows.
    Values are counted first, then cut into ranges, so that a slot with very
    many values is not summed up in a single task.  What needs a table without
    rows is null.
    """
    side = lambda df, old: df.select(F.posexplode("features").alias("slot", "value"), F.lit(old).alias("old"))
    counts = side(before, True).union(side(later, False)).groupBy("slot", "value").agg(
        F.count_if("old").alias("n_before"), F.count_if(~F.col("old")).alias("n_later")
    )
    ranges = materialize(counts.repartitionByRange("slot", "value").withColumn("range", F.spark_partition_id()))
    both = ("n_before", "n_later")
    preceding = Window.partitionBy("slot").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("slot", "range").agg(*[F.sum(c).alias(c) for c in both]).select(
        "slot", "range", *[F.coalesce(F.sum(c).over(preceding), F.lit(0)).alias(f"{c}_offset") for c in both],
        *[F.sum(c).over(Window.partitionBy("slot")).alias(f"{c}_total") for c in both],
    )
    running = Window.partitionBy("slot", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.select("*", *[F.sum(c).over(running).alias(f"{c}_running") for c in both]).join(offsets, ["slot", "range"])
    share = lambda c: F.try_divide(F.col(f"{c}_offset") + F.col(f"{c}_running"), F.col(f"{c}_total"))
    mean = lambda c: F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(c))
    unseen = F.try_divide(F.sum(F.when(F.col("n_before") == 0, F.col("n_later")).otherwise(0)), F.sum("n_later"))
    drift = summed.groupBy("slot").agg(
        F.max(F.abs(share("n_before") - share("n_later"))).alias("distance"),
        mean("n_before").alias("mean_before"),
        mean("n_later").alias("mean_later"),
        F.when(F.sum("n_before") > 0, unseen).alias("unseen_share"),
    )
    slots = before.sparkSession.range(n_features).select(F.col("id").cast("int").alias("slot"))
    return slots.join(drift, "slot", "left")


def connection_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature of the later capture has moved from the lines that the classifiers learned from."""
    later = parse_connection_lines(read_table(spark, tables_dir, LATER_LINES))
    return feature_drift(valid_connections(spark, tables_dir), later)
