"""Streams stop and resume without losing or repeating rows, and end equal to the batch queries."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tabforge.plans.accidents import accident_ingest
from tabforge.plans.connections import connection_lines_parse
from tabforge.sources.run_reports import parse_run_reports
from tabforge.streaming.accidents import (
    append_features,
    hourly_distinct_counts,
    read_hourly_counts,
    upsert_accidents,
)
from tabforge.streaming.common import (
    BATCH_COLUMN,
    insert_new_keys,
    read_batches,
    read_table_stream,
)
from tabforge.streaming.connections import count_classes
from tabforge.streaming.reports import load_reports
from tests.conftest import tables


def _split_copy(spark, source_dir, name, parts, folder):
    """Write table ``name`` as ``parts`` files under ``folder``; return the file names in order."""
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    staging = os.path.join(folder, "staging", name)
    df.repartition(parts).write.parquet(staging)
    return staging, sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))


def _deliver(staging, files, tables_dir, name):
    target = os.path.join(tables_dir, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(os.path.join(staging, f), os.path.join(target, f))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_resumes_without_duplicates(spark):
    work = tempfile.mkdtemp(prefix="tabforge-stream-")
    tables_dir = os.path.join(work, "tables")
    staging, files = _split_copy(spark, tables("odd"), "accidents", 4, work)
    target, rejects, ckpt = (os.path.join(work, x) for x in ("clean", "rejects", "ckpt"))
    _deliver(staging, files[:2], tables_dir, "accidents")
    upsert_accidents(read_table_stream(spark, tables_dir, "accidents", 1), target, rejects, ckpt)
    first = read_batches(spark, target).count()
    _deliver(staging, files[2:] + files[:1], tables_dir, "accidents")
    upsert_accidents(read_table_stream(spark, tables_dir, "accidents", 1), target, rejects, ckpt)
    final = read_batches(spark, target).drop(BATCH_COLUMN)
    expected = accident_ingest(spark, tables("odd"))
    assert first < final.count() == expected.count() == final.select("id").distinct().count()
    cols = ["id", "severity", "start_time", "state", "temperature_f", "weather_condition"]
    assert _rows(final, cols) == _rows(expected, cols)


def test_replayed_batch_changes_nothing(spark):
    work = tempfile.mkdtemp(prefix="tabforge-replay-")
    table = os.path.join(work, "t")
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "k int, v string")
    insert_new_keys(a, table, 0, ["k"])
    insert_new_keys(b, table, 1, ["k"])
    insert_new_keys(b, table, 1, ["k"])
    rows = sorted(tuple(r) for r in read_batches(spark, table).drop(BATCH_COLUMN).collect())
    assert rows == [(1, "x"), (2, "y"), (3, "z")]


def test_hourly_counts_and_features_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="tabforge-hourly-")
    tables_dir = os.path.join(work, "tables")
    staging, files = _split_copy(spark, tables("odd"), "accidents", 3, work)
    counts, ckpt = os.path.join(work, "counts"), os.path.join(work, "ckpt")
    feats, fckpt = os.path.join(work, "features"), os.path.join(work, "fckpt")
    for chunk in (files[:1], files[1:]):
        _deliver(staging, chunk, tables_dir, "accidents")
        hourly_distinct_counts(read_table_stream(spark, tables_dir, "accidents", 1), counts, ckpt)
        append_features(read_table_stream(spark, tables_dir, "accidents", 1), feats, fckpt)
    got = read_hourly_counts(spark, counts)
    raw = spark.read.parquet(os.path.join(tables("odd"), "accidents.parquet"))
    from tabforge.functions import parse_wallclock

    want = (
        raw.select("id", "state", F.date_trunc("hour", parse_wallclock("start_time")).alias("w"))
        .where("state IS NOT NULL AND w IS NOT NULL")
        .groupBy("state", "w")
        .agg(F.count_distinct("id").alias("n"))
    )
    assert _rows(got, ["state", "window_start", "n"]) == _rows(want, ["state", "w", "n"])
    features = read_batches(spark, feats).drop(BATCH_COLUMN)
    assert features.count() == features.select("id").distinct().count() == raw.select("id").distinct().count()


def test_class_counts_and_report_load_resume(spark):
    work = tempfile.mkdtemp(prefix="tabforge-lines-")
    tables_dir = os.path.join(work, "tables")
    staging, files = _split_copy(spark, tables("odd"), "connection_lines", 3, work)
    rstaging, rfiles = _split_copy(spark, tables("odd"), "run_reports", 2, work)
    counts, errors, ckpt = (os.path.join(work, x) for x in ("counts", "errors", "ckpt"))
    metrics, rckpt = os.path.join(work, "metrics"), os.path.join(work, "rckpt")
    for chunk, rchunk in ((files[:1], rfiles[:1]), (files[1:], rfiles[1:])):
        _deliver(staging, chunk, tables_dir, "connection_lines")
        _deliver(rstaging, rchunk, tables_dir, "run_reports")
        count_classes(read_table_stream(spark, tables_dir, "connection_lines", 1), counts, errors, ckpt)
        load_reports(read_table_stream(spark, tables_dir, "run_reports", 1), metrics, rckpt)
    totals = read_batches(spark, counts).groupBy("cls", "valid").agg(F.sum("n").alias("n"))
    lines = spark.read.parquet(os.path.join(tables("odd"), "connection_lines.parquet"))
    assert totals.agg(F.sum("n")).first()[0] == lines.count()
    parsed = connection_lines_parse(spark, tables("odd")).groupBy("cls").count()
    assert _rows(totals.where("valid"), ["cls", "n"]) == _rows(parsed, ["cls", "count"])
    loaded = read_batches(spark, metrics).drop(BATCH_COLUMN)
    reports = spark.read.parquet(os.path.join(tables("odd"), "run_reports.parquet"))
    cols = ["report_id", "split", "metric", "value"]
    assert _rows(loaded, cols) == _rows(parse_run_reports(reports), cols)


def test_scoring_resumes_after_a_stop(spark):
    from tabforge.plans.jobs import logistic_scores
    from tabforge.streaming.connections import save_scoring_model, score_stream

    work = tempfile.mkdtemp(prefix="tabforge-scoring-")
    tables_dir = os.path.join(work, "tables")
    staging, files = _split_copy(spark, tables("odd"), "connection_lines", 3, work)
    model, scores, errors, ckpt = (os.path.join(work, x) for x in ("model", "scores", "errors", "ckpt"))
    save_scoring_model(spark, tables("odd"), model)
    counts = []
    for chunk in (files[:1], files[1:]):
        _deliver(staging, chunk, tables_dir, "connection_lines")
        score_stream(read_table_stream(spark, tables_dir, "connection_lines", 1), model, scores, errors, ckpt)
        counts.append(read_batches(spark, scores).count())
    cols = ["line_no", F.round("probability", 9)]
    assert 0 < counts[0] < counts[1]
    assert _rows(read_batches(spark, scores), cols) == _rows(logistic_scores(spark, tables("odd")), cols)


def test_stream_scoring_equals_batch_scores(spark):
    from tabforge.plans.jobs import logistic_scores
    from tabforge.streaming.connections import connection_stream_scoring

    folder = tables("sf0.01")
    streamed = {r.line_no: (r.probability, r.anomaly) for r in connection_stream_scoring(spark, folder).collect()}
    batch = {r.line_no: (r.probability, r.prediction_tuned == 1.0) for r in logistic_scores(spark, folder).collect()}
    assert streamed.keys() == batch.keys()
    assert all(abs(streamed[k][0] - batch[k][0]) < 1e-12 and streamed[k][1] == batch[k][1] for k in batch)
