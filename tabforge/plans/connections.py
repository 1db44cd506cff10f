"""Queries over the labelled connection text lines: parsing, quarantine and feature profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.features import as_array, categorical_slots, fit_scaler, with_vector
from tabforge.operators.split import keyed_split
from tabforge.presets import CONNECTION_FEATURES, DEFAULT_SEED, TRAIN_SHARE, TREE_MAX_CATEGORIES
from tabforge.sources.connection_lines import (
    connection_line_errors as line_errors,
    parse_connection_lines,
    read_connection_lines,
    valid_line,
)


def valid_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines as ``(line_no, features, cls, label)``."""
    return parse_connection_lines(read_connection_lines(spark, tables_dir))


def connection_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """41 numeric features, class text and binary label of every valid line."""
    return valid_connections(spark, tables_dir)


def connection_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be parsed, with the first reason each one fails."""
    return line_errors(read_connection_lines(spark, tables_dir))


def connection_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid and invalid lines, from one pass."""
    lines = read_connection_lines(spark, tables_dir)
    ok = valid_line(CONNECTION_FEATURES)
    return lines.agg(
        F.count_if(ok).alias("valid_lines"), F.count_if(~ok).alias("invalid_lines")
    )


def label_index_table(parsed: DataFrame) -> DataFrame:
    """``(label, label_text, n, label_index)``: labels by falling count, ties by text form."""
    counts = parsed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("n"), F.asc("label_text"))
    return counts.withColumn("label_text", F.col("label").cast("string")).select(
        "label", "label_text", "n", (F.row_number().over(w) - 1).cast("double").alias("label_index")
    )


def connection_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary labels indexed by falling frequency, as the tree job orders its classes."""
    return label_index_table(valid_connections(spark, tables_dir))


def connection_categorical_slots(
    spark: SparkSession, tables_dir: str, max_categories: int = TREE_MAX_CATEGORIES
) -> DataFrame:
    """Which of the 41 slots are categorical, and the index order of their values."""
    parsed = valid_connections(spark, tables_dir)
    return categorical_slots(parsed, "features", CONNECTION_FEATURES, max_categories)


def connection_feature_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature divided by its slot's sample standard deviation, without centring."""
    examples = with_vector(valid_connections(spark, tables_dir), "features", "vector")
    scaler = fit_scaler(examples, "vector", "scaled_vector")
    return scaler.transform(examples).select("line_no", as_array("scaled_vector").alias("scaled"))


def keyed_holdout_split(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Train/test assignment of each valid line from the seed and its line number."""
    parsed = valid_connections(spark, tables_dir).select("line_no")
    return keyed_split(parsed, "line_no", seed, train_share).select("line_no", "split")


def connection_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per class name as written, its binary label and its share of valid lines."""
    parsed = valid_connections(spark, tables_dir)
    counts = parsed.groupBy("cls").agg(F.first("label").alias("label"), F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("cls", "label", "n", (F.col("n") / total).alias("share"))


def connection_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each slot, per label.

    All 41 slots are summarised by one grouped aggregation (no explode), then
    turned into one row per (label, slot).
    """
    parsed = valid_connections(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(CONNECTION_FEATURES):
        x = F.col("features")[i]
        aggs += [
            F.avg(x).alias(f"_mean{i}"),
            F.stddev_samp(x).alias(f"_sd{i}"),
            F.min(x).alias(f"_min{i}"),
            F.max(x).alias(f"_max{i}"),
        ]
    per_label = parsed.groupBy("label").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("slot"),
                F.col(f"_mean{i}").alias("mean"),
                F.col(f"_sd{i}").alias("sd"),
                F.col(f"_min{i}").alias("min"),
                F.col(f"_max{i}").alias("max"),
            )
            for i in range(CONNECTION_FEATURES)
        ]
    )
    return per_label.select("label", F.col("_n").alias("n"), F.inline(entries)).select(
        "label", "slot", "n", "mean", "sd", "min", "max"
    )


def connection_repeat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid line texts captured more than once: copies and the first line number."""
    lines = read_connection_lines(spark, tables_dir)
    valid = parse_connection_lines(lines, keep=("line_no", "line"))
    return (
        valid.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") > 1)
    )


def connection_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors seen with both labels; they bound any classifier's accuracy."""
    parsed = valid_connections(spark, tables_dir)
    return (
        parsed.groupBy("features")
        .agg(
            F.count_if(F.col("label") == 0.0).alias("n_normal"),
            F.count_if(F.col("label") == 1.0).alias("n_other"),
        )
        .where((F.col("n_normal") > 0) & (F.col("n_other") > 0))
    )
