"""Keep costly fits of a table for as long as the table stays as it is."""

from __future__ import annotations

import functools
from collections import OrderedDict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_version(spark: SparkSession, tables_dir: str, table: str) -> int:
    """A number that changes when a file of the table is added, removed or written anew."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{table}.parquet")
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files, seen = system.listFiles(path, True), []
    while files.hasNext():
        status = files.next()
        seen.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hash(tuple(sorted(seen)))


def _release(value: object) -> None:
    for held in (value, *[getattr(value, name, None) for name in ("base", "scored", "train_counts")]):
        if isinstance(held, DataFrame):
            held.unpersist()
    if hasattr(value, "release"):
        value.release()


def follows_table(table: str, kept: int) -> Callable:
    """Memoise ``build(spark, tables_dir, *args)`` per session, folder and arguments until ``table`` changes.

    At most ``kept`` results stay; what leaves gives its cached data back.
    """

    def decorate(build: Callable) -> Callable:
        results: OrderedDict = OrderedDict()

        @functools.wraps(build)
        def get(spark: SparkSession, tables_dir: str, *args):
            key, version = (spark, tables_dir, args), table_version(spark, tables_dir, table)
            found = results.pop(key, None)
            if found is not None and found[0] != version:
                _release(found[1])
                found = None
            if found is None:
                found = version, build(spark, tables_dir, *args)
            results[key] = found
            while len(results) > kept:
                _release(results.popitem(last=False)[1][1])
            return found[1]

        return get

    return decorate
