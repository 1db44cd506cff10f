"""Selection helpers and text/CSV scans on small built inputs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tabforge.sources.connection_lines import labeled_text_scan


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(
        [(1, "a", 1.0), (2, None, float("nan")), (3, "c", None), (4, "a", 2.0)], "k int, s string, x double"
    )


def test_labeled_text_scan_fail_and_drop(spark):
    folder = tempfile.mkdtemp(prefix="tabforge-text-")
    good = ",".join(["1"] * 41)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write(f"{good},normal\n{good},flood\n{good[:-2]},normal\n")
    dropped = labeled_text_scan(spark, folder, on_error="drop").collect()
    assert sorted(r.label for r in dropped) == [0.0, 1.0]
    with pytest.raises(Exception):
        labeled_text_scan(spark, folder, on_error="fail").collect()


def test_text_lines_numbered_consecutively(spark, tmp_path):
    from tabforge.sources.connection_lines import read_labeled_text

    for i in range(3):
        (tmp_path / f"part-{i}.txt").write_text("".join(f"{i}-{j}\n" for j in range(5 + i)), encoding="utf-8")
    rows = read_labeled_text(spark, str(tmp_path)).collect()
    assert sorted(r.line_no for r in rows) == list(range(18))
    again = {r.line: r.line_no for r in read_labeled_text(spark, str(tmp_path)).collect()}
    assert again == {r.line: r.line_no for r in rows}
    # Smaller read splits deal the lines to other tasks, but number them alike.
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("9", "17"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert {r.line: r.line_no for r in read_labeled_text(spark, str(tmp_path)).collect()} == again
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert [line for line, _ in sorted(again.items(), key=lambda x: x[1])] == [f"{i}-{j}" for i in range(3) for j in range(5 + i)]
