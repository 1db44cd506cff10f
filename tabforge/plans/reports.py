"""Queries over saved classifier run reports: parsing, validation and baseline tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.sources.run_reports import (
    JOB_PREFIXES,
    METRIC_LINES,
    SEED_LINE,
    parse_run_reports,
    read_run_reports,
    with_report_fields,
)


def first_of_each_body(reports: DataFrame) -> DataFrame:
    """Keep one report per distinct body: the one with the smallest report_id."""
    return reports.groupBy("body").agg(F.min("report_id").alias("report_id")).select("report_id")


def run_report_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long metrics table ``(report_id, job, seed, split, metric, value)`` from report texts."""
    return parse_run_reports(read_run_reports(spark, tables_dir))


def _counted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = read_run_reports(spark, tables_dir)
    keep = first_of_each_body(reports)
    parsed = parse_run_reports(reports).where(F.col("job").isNotNull())
    return parsed.join(keep, on="report_id", how="left_semi")


def run_report_baseline_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job, split and metric: runs, mean, sample deviation, range and the reports at the extremes."""
    metrics = _counted_metrics(spark, tables_dir)
    by_value_low = F.struct(F.col("value"), F.col("report_id"))
    by_value_high = F.struct(F.col("value"), (-F.col("report_id")).alias("neg_id"))
    return metrics.groupBy("job", "split", "metric").agg(
        F.count("value").cast("bigint").alias("runs"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.min(by_value_low)["report_id"].alias("min_report_id"),
        (-F.max(by_value_high)["neg_id"]).alias("max_report_id"),
    )


def model_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three classifier kinds compared from their reports, ranked by mean test accuracy."""
    metrics = _counted_metrics(spark, tables_dir)
    is_test_acc = (F.col("split") == "test") & (F.col("metric") == "accuracy")
    is_train_acc = (F.col("split") == "train") & (F.col("metric") == "accuracy")
    is_time = (F.col("split") == "all") & (F.col("metric") == "elapsed_ms")
    per_job = metrics.groupBy("job").agg(
        F.count_if(is_test_acc).cast("bigint").alias("runs"),
        F.avg(F.when(is_test_acc, F.col("value"))).alias("mean_test_accuracy"),
        F.avg(F.when(is_train_acc, F.col("value"))).alias("mean_train_accuracy"),
        (F.avg(F.when(is_time, F.col("value"))) / 1000.0).alias("mean_seconds"),
    )
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc_nulls_last("mean_test_accuracy"), F.asc("job"))
    return per_job.select(
        "job",
        "runs",
        "mean_test_accuracy",
        "mean_train_accuracy",
        (F.col("mean_train_accuracy") - F.col("mean_test_accuracy")).alias("gap"),
        "mean_seconds",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def report_coefficients(reports: DataFrame) -> DataFrame:
    """``(report_id, size, slot, value)``: one row per listed coefficient of a well-formed line."""
    fields = with_report_fields(reports).where(F.col("coef_indices").isNotNull())
    return fields.select(
        "report_id",
        F.col("coef_size").alias("size"),
        F.inline(F.arrays_zip(F.col("coef_indices").alias("slot"), F.col("coef_values").alias("value"))),
    ).select("report_id", "size", F.col("slot").cast("int"), F.col("value").cast("double"))


def run_report_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse coefficient vectors of logistic run reports, one row per non-zero coefficient."""
    return report_coefficients(read_run_reports(spark, tables_dir))


def coefficient_slot_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each slot is kept across distinct logistic reports, with its mean coefficient."""
    reports = read_run_reports(spark, tables_dir)
    counted = reports.join(first_of_each_body(reports), on="report_id", how="left_semi")
    fields = with_report_fields(counted).where(F.col("coef_indices").isNotNull())
    runs = fields.agg(F.count(F.lit(1)).alias("runs"))
    coefs = fields.select(
        "report_id",
        F.inline(F.arrays_zip(F.col("coef_indices").alias("slot"), F.col("coef_values").alias("value"))),
    )
    per_slot = coefs.groupBy("slot").agg(
        F.count_distinct("report_id").alias("kept"),
        F.avg("value").alias("mean_value"),
        F.bool_and(F.col("value") < 0).alias("all_negative"),
    )
    total = runs.first()["runs"]
    return per_slot.select(
        F.col("slot").cast("int"),
        F.lit(total).cast("bigint").alias("runs"),
        F.col("kept").cast("bigint"),
        (F.col("kept") / F.lit(total)).alias("kept_share"),
        "mean_value",
        "all_negative",
    )


# Lines every report needs, and the extra lines of each job.
COMMON_LINES = ["Test Accuracy", "Test Error", "Train Accuracy", "Train Error", "Time taken(ms)"]
JOB_LINES = {
    "logistic_regression": ["Coefficients", "Intercept", "Area Under ROC"],
    "random_forest": ["Test Recall", "Test Precision", "Recall", "Train Precision"],
}
RANGE_LINES = [
    "Test Accuracy", "Test Error", "Train Accuracy", "Train Error", "Test Recall", "Test Precision",
    "Recall", "Train Precision", "Area Under ROC",
]


def report_problems(reports: DataFrame) -> DataFrame:
    """``(report_id, problem, detail)`` for every completeness or consistency problem found."""
    fields = with_report_fields(reports)
    first_ids = first_of_each_body(reports).withColumn("_first", F.lit(True))
    fields = fields.join(first_ids, on="report_id", how="left")

    def metric(name):
        return F.col(f"`m:{name}`")

    checks = [
        F.struct(F.lit("unknown_job").alias("problem"), F.lit(None).cast("string").alias("detail"),
                 F.col("job").isNull().alias("hit")),
        F.struct(F.lit("no_seed").alias("problem"), F.lit(None).cast("string").alias("detail"),
                 F.col("seed").isNull().alias("hit")),
        F.struct(F.lit("repeated_body").alias("problem"), F.lit(None).cast("string").alias("detail"),
                 F.col("_first").isNull().alias("hit")),
    ]
    for name in COMMON_LINES:
        checks.append(F.struct(F.lit("missing_metric").alias("problem"), F.lit(name).alias("detail"),
                               metric(name).isNull().alias("hit")))
    for job, names in JOB_LINES.items():
        for name in names:
            absent = F.col("coef_indices").isNull() if name == "Coefficients" else metric(name).isNull()
            checks.append(F.struct(F.lit("missing_metric").alias("problem"), F.lit(name).alias("detail"),
                                   ((F.col("job") == job) & absent).alias("hit")))
    for split, acc, err in (("test", "Test Accuracy", "Test Error"), ("train", "Train Accuracy", "Train Error")):
        off = F.abs(metric(acc) + metric(err) - 1.0) > 1e-9
        checks.append(F.struct(F.lit("error_mismatch").alias("problem"), F.lit(split).alias("detail"),
                               F.coalesce(off, F.lit(False)).alias("hit")))
    for name in RANGE_LINES:
        out = (metric(name) < 0.0) | (metric(name) > 1.0) | F.isnan(metric(name))
        checks.append(F.struct(F.lit("out_of_range").alias("problem"), F.lit(name).alias("detail"),
                               F.coalesce(out, F.lit(False)).alias("hit")))
    return (
        fields.select("report_id", F.inline(F.array(*checks)))
        .where(F.col("hit"))
        .select("report_id", "problem", "detail")
    )


def run_report_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of completeness and consistency found in the saved run reports."""
    return report_problems(read_run_reports(spark, tables_dir))


__all__ = [
    "JOB_PREFIXES",
    "METRIC_LINES",
    "SEED_LINE",
    "coefficient_slot_stability",
    "model_comparison_report",
    "run_report_baseline_summary",
    "run_report_coefficients",
    "run_report_parse",
    "run_report_validation",
]
