"""Streaming load of newly written run reports into the long metrics table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabforge.session import scratch_path
from tabforge.sources.run_reports import parse_run_reports
from tabforge.streaming.common import (
    BATCH_COLUMN,
    insert_new_keys,
    read_batches,
    read_table_stream,
    run_until_caught_up,
)

METRIC_KEYS = ["report_id", "split", "metric"]


def load_reports(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Parse each micro-batch of reports and merge its rows into ``table`` by (report_id, split, metric)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        insert_new_keys(parse_run_reports(batch), table, batch_id, METRIC_KEYS)

    run_until_caught_up(stream, checkpoint, handler=handle)


def run_report_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics table after loading every report that has appeared, once caught up."""
    source = read_table_stream(spark, tables_dir, "run_reports")
    work = scratch_path(spark, "report-load")
    table = os.path.join(work, "metrics")
    load_reports(source, table, os.path.join(work, "checkpoint"))
    return read_batches(spark, table).drop(BATCH_COLUMN).select(
        "report_id", "job", "seed", "split", "metric", "value"
    )
