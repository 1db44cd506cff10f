"""Shared plumbing of the streaming jobs: file sources, idempotent batch sinks, runs."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel
from pyspark.sql.streaming import StreamingQuery

from tabforge.session import BROADCAST_MAX_ROWS
from tabforge.sources.tables import table_path

BATCH_COLUMN = "batch_id"


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its (possibly remote) file system."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` of ``tables_dir`` (``<name>.parquet``, a file or a folder of part files) as a stream.

    Each file is read exactly once; files added later arrive as new micro-batches.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def read_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream; the schema is taken from the files present."""
    reader = spark.readStream.schema(spark.read.parquet(folder).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_folder(table: str, batch_id: int) -> str:
    return os.path.join(table, f"{BATCH_COLUMN}={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows into the table's folder for that batch.

    Only a replay of the same batch finds the folder present; it was written
    by this stream for this batch id, and is replaced so the replay leaves
    the table as a single run of the batch would.
    """
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def earlier_batches(spark: SparkSession, table: str, batch_id: int, schema) -> DataFrame | None:
    """Rows written by batches before ``batch_id``; None when nothing was written yet."""
    if not path_exists(spark, table):
        return None
    df = spark.read.schema(schema).option("basePath", table).parquet(table)
    return df.where(F.col(BATCH_COLUMN) < batch_id)


def insert_new_keys(
    batch: DataFrame, table: str, batch_id: int, keys: Sequence[str]
) -> DataFrame:
    """Merge a micro-batch into ``table`` by ``keys``: rows whose key is already stored are skipped.

    The batch is de-duplicated on the keys first.  Its keys (a size-checked
    lookup, broadcast when small) are matched against the stored keys with a
    semi-join, so the stored table is only scanned, never shuffled; the batch
    then drops the keys found.  Replays and repeated deliveries are harmless.
    Returns the rows this batch added, read back from the table.
    """
    spark = batch.sparkSession
    keys = list(keys)
    batch = batch.dropDuplicates(keys).persist(StorageLevel.MEMORY_AND_DISK)
    schema = batch.schema.add(BATCH_COLUMN, "long")
    stored = earlier_batches(spark, table, batch_id, schema)
    fresh = batch
    if stored is not None:
        batch_keys = batch.select(*keys)
        if batch.count() <= BROADCAST_MAX_ROWS:
            batch_keys = F.broadcast(batch_keys)
        seen = stored.select(*keys).join(batch_keys, on=keys, how="left_semi").distinct()
        fresh = batch.join(seen, on=keys, how="left_anti")
    write_batch(fresh, table, batch_id)
    batch.unpersist()
    return spark.read.schema(fresh.schema).parquet(batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a batch-folder table, the batch id as a column."""
    return spark.read.option("basePath", table).parquet(table)


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    sink_path: str | None = None,
) -> None:
    """Process everything available now, then stop; progress stays in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query: StreamingQuery = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
