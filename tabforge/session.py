"""Session-level helpers: durable scratch space, materialisation and size-checked joins."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows of a derived lookup table that is shipped to every
# executor as a broadcast; beyond it the join falls back to a shuffle join
# (with adaptive skew splitting).
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder used for checkpoints and intermediate tables.

    The folder comes from the session (``spark.checkpoint.dir`` or a directory
    already set on the SparkContext).  Only a local-mode session without one
    gets a fresh temporary folder; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running jobs"
            )
        configured = tempfile.mkdtemp(prefix="tabforge-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the reliable checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a derived lookup table (an aggregate) back onto row-level data.

    The lookup is written to the checkpoint folder and counted first; unlike a
    cached table, that copy is never taken for the lookup of a later state of
    the same files, and it goes when it is no longer referenced.  It is broadcast only when the
    count is within ``max_broadcast_rows``; otherwise a shuffle join is planned
    and adaptive execution splits any hot key.  The row-level side is never
    shuffled when the lookup is small.
    """
    lookup = materialize(lookup)
    n = lookup.count()
    if n <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup), on=on, how=how)
    return rows.join(lookup, on=on, how=how)
