"""A severity forest that is saved with its preparation and predicts later accidents."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.encode import frequency_rank_codes, group_means
from tabforge.operators.features import fit_category_index, fit_label_index, with_vector
from tabforge.operators.metrics import class_metrics, confusion_counts, split_metrics
from tabforge.operators.models import random_forest
from tabforge.plans.accidents import IMPUTATION_KEYS, accident_ingest, severity_columns, severity_rows
from tabforge.presets import DEFAULT_SEED, FOREST_MAX_CATEGORIES, SEVERITY_FEATURES, WEATHER_MEASURES
from tabforge.session import join_lookup, materialize, scratch_path
from tabforge.sources.run_reports import write_run_report

DEFAULT_YEAR = 2021


def _with_vector(rows: DataFrame, codes: DataFrame, spare: int) -> DataFrame:
    """Rows with their side coded and all features in one vector; sides without a code share ``spare``."""
    coded = join_lookup(rows, codes, ["side"], "left").withColumn("side", F.coalesce("code", F.lit(spare)))
    kept = [c for c in rows.columns if c not in (*SEVERITY_FEATURES, "severity")]
    typed = coded.select(*kept, *severity_columns())
    return with_vector(typed.withColumn("features", F.array(*[F.col(c).cast("double") for c in SEVERITY_FEATURES])), "features", "vector")


def fit_severity_forest(accidents: DataFrame, path: str, seed: int = DEFAULT_SEED) -> None:
    """Fit the severity forest on clean accidents and save it in the new folder ``path``.

    The folder also holds all that the preparation learned from these
    accidents: weather means, side codes, category and class indexes.
    """
    spark = accidents.sparkSession
    dated = accidents.withColumn("ts", F.col("start_time")).withColumn("Month", F.month("start_time"))
    group_means(dated, IMPUTATION_KEYS, WEATHER_MEASURES, prefix="_fill_").drop("rows").write.parquet(os.path.join(path, "weather_means"))
    rows = materialize(severity_rows(dated, spark.read.parquet(os.path.join(path, "weather_means"))))
    frequency_rank_codes(rows, "side").write.parquet(os.path.join(path, "side_codes"))
    codes = spark.read.parquet(os.path.join(path, "side_codes"))
    examples = materialize(_with_vector(rows, codes, codes.count()).select("vector", "severity"))
    labels = fit_label_index(examples, "severity", "label")
    categories = fit_category_index(examples, "vector", "indexed", FOREST_MAX_CATEGORIES)
    model = random_forest("indexed", "label", seed).fit(categories.transform(labels.transform(examples)))
    # Values that the fit never saw get an index of their own, so they neither stop a job nor drop rows.
    categories = categories.copy({categories.handleInvalid: "keep"})
    decode = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=labels.labels)
    PipelineModel([categories, model, decode]).save(os.path.join(path, "model"))


def predict_severity(accidents: DataFrame, path: str) -> DataFrame:
    """``(id, severity_class, predicted_class, confidence)`` of clean accidents by a saved forest.

    Accidents that the preparation drops give no row.  A prediction depends on
    its own accident and the saved folder alone.
    """
    spark = accidents.sparkSession
    codes = spark.read.parquet(os.path.join(path, "side_codes"))
    dated = accidents.withColumn("ts", F.col("start_time"))
    rows = severity_rows(dated, spark.read.parquet(os.path.join(path, "weather_means")), ["id"])
    scored = PipelineModel.load(os.path.join(path, "model")).transform(_with_vector(rows, codes, codes.count()))
    return scored.select("id", F.col("severity").alias("severity_class"), "predicted_class", F.array_max(vector_to_array("probability")).alias("confidence"))


def prediction_metrics(predicted: DataFrame) -> DataFrame:
    """``(n_rows, accuracy, error, weighted_recall, weighted_precision)`` of predicted accidents."""
    both = predicted.withColumn("split", F.lit("all"))
    return split_metrics(class_metrics(confusion_counts(both, "severity_class", "predicted_class"))).drop("split")


def report_predictions(predicted: DataFrame, folder: str) -> None:
    """Write accuracy, weighted recall and weighted precision of predicted accidents as a text report."""
    found = prediction_metrics(predicted).first()
    names = {"accuracy": "Accuracy", "error": "Error", "weighted_recall": "Recall", "weighted_precision": "Precision"}
    write_run_report(predicted.sparkSession, [f"{text} = {found[name] if found else None}" for name, text in names.items()], folder)


def severity_forest_next_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, seed: int = DEFAULT_SEED) -> DataFrame:
    """Severity of a year's accidents, predicted by a forest that learned from all years before.

    Model and report are saved in the checkpoint folder.
    """
    clean = accident_ingest(spark, tables_dir)
    path = scratch_path(spark, "severity-forest")
    fit_severity_forest(clean.where(F.year("start_time") < year), path, seed)
    predicted = materialize(predict_severity(clean.where(F.year("start_time") == year), path))
    report_predictions(predicted, os.path.join(path, "report"))
    return predicted
