"""Corpus statistics of a fixed size, built per task and merged in a tree."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from tabforge.llm.text import bounded_batches

# Tasks that build statistics at once, for each core; more input only makes them longer.
TASKS_PER_CORE = 4


def _merged_into(arrays: RDD, width: int, merge: Callable) -> RDD:
    """The arrays merged into at most ``width`` of them, one in each partition that has any."""

    def merged(part):
        part = iter(part)
        return [reduce(merge, part, first) for first in itertools.islice(part, 1)]

    keyed = arrays.mapPartitionsWithIndex(lambda i, part: [(i % width, x) for x in part])
    return keyed.partitionBy(width, int).values().mapPartitions(merged)


def merged_arrays(
    df: DataFrame,
    build: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Build one array in each task over all rows of ``df`` and merge them on the executors.

    The array's size must not depend on the rows.  Inputs of many partitions
    are read by ``TASKS_PER_CORE`` tasks for each core, so the merged volume
    follows the cluster and not the corpus.  A lost task is simply run again.
    """
    tasks = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism

    def run(batches):
        array = build(batches)
        yield pa.RecordBatch.from_pydict({"dtype": [array.dtype.str], "shape": [list(array.shape)], "data": [array.tobytes()]})

    def unpack(row):
        return np.frombuffer(row.data, row.dtype).reshape(row.shape)

    parts = df.coalesce(tasks).transform(bounded_batches).mapInArrow(run, "dtype string, shape array<long>, data binary").rdd
    if not parts.getNumPartitions():
        return build(())
    arrays = parts.map(unpack)
    # Two rounds of merging, so that the driver receives a single array.
    for width in (math.isqrt(parts.getNumPartitions()), 1):
        arrays = _merged_into(arrays, width, merge)
    return arrays.first()
