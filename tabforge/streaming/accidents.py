"""Streaming accident jobs: clean upsert by id, hourly distinct counts, row-level features."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import leading_int, parse_wallclock, severity_class
from tabforge.plans.accidents import (
    accident_validity,
    clean_accident_columns,
    twilight_columns,
    weather_columns,
    wind_columns,
)
from tabforge.functions import calendar_columns
from tabforge.presets import CALENDAR_COLUMNS, TWILIGHT_COLUMNS, WEATHER_KEYWORDS, WIND_FLAGS
from tabforge.session import scratch_path
from tabforge.streaming.common import (
    BATCH_COLUMN,
    insert_new_keys,
    read_batches,
    read_table_stream,
    run_until_caught_up,
    write_batch,
)


def upsert_accidents(
    stream: DataFrame, target: str, rejects: str, checkpoint: str
) -> None:
    """Clean each arriving micro-batch and upsert it into ``target`` by id.

    Invalid rows go to ``rejects`` with their reason.  Copies of an id are
    identical, so an id already stored keeps its row and later copies are
    skipped; replaying a batch rewrites only that batch's folder.
    """
    columns = stream.columns

    def handle(batch: DataFrame, batch_id: int) -> None:
        reason = accident_validity(batch)
        tagged = batch.withColumn("_reason", reason)
        write_batch(
            tagged.where(F.col("_reason").isNotNull()).select(
                "id", F.col("_reason").alias("reason"), *[c for c in columns if c != "id"]
            ),
            rejects,
            batch_id,
        )
        valid = tagged.where(F.col("_reason").isNull()).select(*columns).distinct()
        insert_new_keys(valid.select(*clean_accident_columns(batch.select(*columns))), target, batch_id, ["id"])

    run_until_caught_up(stream, checkpoint, handler=handle)


def accident_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw accidents into a clean table keyed by id; returns the table once caught up."""
    source = read_table_stream(spark, tables_dir, "accidents")
    work = scratch_path(spark, "accident-upsert")
    target = os.path.join(work, "clean")
    upsert_accidents(
        source,
        target,
        os.path.join(work, "rejects"),
        os.path.join(work, "checkpoint"),
    )
    return read_batches(spark, target).drop(BATCH_COLUMN).select(*source.columns)


def hourly_distinct_counts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Running distinct-id counts per state and start hour, late rows included.

    Each micro-batch collapses repeated deliveries with a hash aggregation
    (copies of a hot id merge on the map side), keeps only ids not seen in
    earlier batches (``table/ids``, a table on shared storage, matched with a
    broadcast semi-join) and writes the counts those new ids add to
    ``table/counts``.  No id is ever dropped for lateness, no state lives in
    executor memory, and a replayed batch rewrites only its own folders.
    """
    ts = parse_wallclock("start_time")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (
            batch.select("id", "state", F.date_trunc("hour", ts).cast("timestamp_ntz").alias("window_start"))
            .where(F.col("state").isNotNull() & F.col("window_start").isNotNull())
            .distinct()
        )
        fresh = insert_new_keys(rows, os.path.join(table, "ids"), batch_id, ["id"])
        added = fresh.groupBy("state", "window_start").agg(F.count(F.lit(1)).alias("n"))
        write_batch(added, os.path.join(table, "counts"), batch_id)

    run_until_caught_up(stream, checkpoint, handler=handle)


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts of an hourly-counts table: the per-batch additions summed."""
    counts = read_batches(spark, os.path.join(table, "counts"))
    return counts.groupBy("state", "window_start").agg(F.sum("n").cast("bigint").alias("n"))


def accident_stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accidents per state and hour over the accident stream, once caught up."""
    source = read_table_stream(spark, tables_dir, "accidents")
    work = scratch_path(spark, "accident-hourly")
    table = os.path.join(work, "hourly")
    hourly_distinct_counts(source, table, os.path.join(work, "checkpoint"))
    return read_hourly_counts(spark, table).select("state", "window_start", "n")


def feature_columns(df: DataFrame) -> DataFrame:
    """Row-level severity features of accident rows; whole-table encodings are left out."""
    ts = parse_wallclock("start_time")
    out = df.withColumn("ts", ts).withColumns(calendar_columns("ts"))
    out = out.withColumns({k: v for k, v in wind_columns().items() if k != "wind"})
    out = out.withColumns(weather_columns()).withColumns(twilight_columns())
    return out.select(
        "id",
        *CALENDAR_COLUMNS,
        *WIND_FLAGS,
        *WEATHER_KEYWORDS.keys(),
        *TWILIGHT_COLUMNS,
        leading_int("zipcode").alias("zip_code"),
        severity_class("severity").alias("severity_class"),
    )


def append_features(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append the features of each newly seen id to ``table`` as batches arrive.

    Repeated deliveries collapse within a batch (map-side) and ids already
    stored by earlier batches are skipped, so every id appears once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        insert_new_keys(feature_columns(batch).distinct(), table, batch_id, ["id"])

    run_until_caught_up(stream, checkpoint, handler=handle)


def accident_stream_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity features appended to an output table as accidents arrive, once caught up."""
    source = read_table_stream(spark, tables_dir, "accidents")
    work = scratch_path(spark, "accident-features")
    out = os.path.join(work, "features")
    append_features(source, out, os.path.join(work, "checkpoint"))
    return read_batches(spark, out).drop(BATCH_COLUMN)
