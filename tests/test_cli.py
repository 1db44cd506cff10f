"""Command-line jobs write reports that the report parser reads back, and metrics tables."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from tabforge.cli import main
from tabforge.sources.run_reports import parse_run_reports
from tests.conftest import tables


def _report(spark, folder, path_name):
    body = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(os.path.join(folder, "*.txt"))))
    df = spark.createDataFrame([(1, path_name, None, body)], "report_id long, path string, written_at timestamp, body string")
    return {(r.split, r.metric): r.value for r in parse_run_reports(df).collect()}


def test_tree_logistic_and_forest_commands(spark):
    out = tempfile.mkdtemp(prefix="tabforge-cli-")
    lines = os.path.join(tables("sf0.001"), "connection_lines.parquet")
    main(["tree-job", lines, os.path.join(out, "dt"), "--seed", "5"])
    main(["logistic-job", lines, os.path.join(out, "lr"), "--seed", "5"])
    main(["prepare-accidents", os.path.join(tables("sf0.001"), "accidents.parquet"), os.path.join(out, "prep")])
    main(["forest-job", os.path.join(out, "prep"), os.path.join(out, "rf"), "--seed", "5"])

    tree = _report(spark, os.path.join(out, "dt", "report"), "results/dt_run/part-00000")
    metrics = {(r.split, r.metric): r.value for r in spark.read.parquet(os.path.join(out, "dt", "metrics")).collect()}
    assert tree[("test", "accuracy")] == pytest.approx(metrics[("test", "accuracy")])
    assert tree[("all", "elapsed_ms")] > 0

    logistic = _report(spark, os.path.join(out, "lr", "report"), "results/lr_run/part-00000")
    lr_metrics = {(r.split, r.metric): r.value for r in spark.read.parquet(os.path.join(out, "lr", "metrics")).collect()}
    assert logistic[("train", "auc")] == pytest.approx(lr_metrics[("train", "auc")])
    assert logistic[("test", "accuracy")] == pytest.approx(lr_metrics[("test", "accuracy")])
    assert spark.read.parquet(os.path.join(out, "lr", "objective_history")).count() >= 1

    forest = _report(spark, os.path.join(out, "rf", "report"), "results/rf_run/part-00000")
    # One query over the metrics of all jobs compares their accuracy and run time.
    runs = spark.read.parquet(*[os.path.join(out, j, "metrics") for j in ("dt", "lr", "rf")])
    named = runs.where("(split = 'test' and metric = 'accuracy') or metric = 'elapsed_ms'").groupBy("job").count().collect()
    assert {tuple(r) for r in named} == {("decision_tree", 2), ("logistic_regression", 2), ("random_forest", 2)}
    assert forest[("test", "weighted_recall")] == pytest.approx(forest[("test", "accuracy")])
    assert forest[("train", "weighted_recall")] == pytest.approx(forest[("train", "accuracy")])


def test_existing_outputs_are_kept_unless_overwrite_is_asked(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tabforge-cli-"), "prep")
    raw = os.path.join(tables("sf0.001"), "accidents.parquet")
    main(["prepare-accidents", raw, out])
    with pytest.raises(Exception):
        main(["prepare-accidents", raw, out])
    main(["prepare-accidents", raw, out, "--overwrite"])
    assert glob.glob(os.path.join(out, "*.csv"))


def test_ingesting_the_same_input_again_leaves_the_same_table(spark):
    out = tempfile.mkdtemp(prefix="tabforge-cli-")
    raw = os.path.join(tables("odd"), "accidents.parquet")
    states = []
    for options in ([], ["--overwrite"]):
        main(["ingest-accidents", raw, os.path.join(out, "accidents"), *options])
        clean, rejects = (spark.read.parquet(os.path.join(out, "accidents", t)) for t in ("clean", "rejects"))
        states.append([sorted(map(str, t.select(sorted(t.columns)).collect())) for t in (clean, rejects)])
    assert states[0] == states[1] and states[0][0]


def test_repeat_and_stream_commands(spark):
    out = tempfile.mkdtemp(prefix="tabforge-cli-")
    lines = os.path.join(tables("sf0.001"), "connection_lines.parquet")
    main(["repeat-tree-job", lines, os.path.join(out, "rep"), "--seeds", "1,2"])
    runs = spark.read.parquet(os.path.join(out, "rep", "metrics"))
    assert sorted(r.seed for r in runs.select("seed").distinct().collect()) == [1, 2]
    summary = {(r.split, r.metric): r for r in spark.read.parquet(os.path.join(out, "rep", "summary")).collect()}
    assert summary[("test", "accuracy")].runs == 2

    source = os.path.join(out, "incoming")
    spark.read.parquet(lines).repartition(2).write.parquet(source)
    main(["save-scoring-model", lines, os.path.join(out, "model")])
    main(["stream-scoring", source, os.path.join(out, "model"), os.path.join(out, "scored")])
    main(["stream-class-counts", source, os.path.join(out, "counts")])
    main(["stream-class-counts", source, os.path.join(out, "counts")])
    scored = spark.read.parquet(os.path.join(out, "scored", "scores"))
    counts = spark.read.parquet(os.path.join(out, "counts", "counts"))
    total = spark.read.parquet(lines).count()
    assert counts.groupBy().sum("n").first()[0] == total
    assert scored.count() == scored.select("line_no").distinct().count() > 0
