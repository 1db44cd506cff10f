"""Command-line jobs: each runs one whole job on a cluster-sized input and writes its outputs.

    python -m tabforge.cli prepare-accidents RAW OUT
    python -m tabforge.cli ingest-accidents RAW OUT
    python -m tabforge.cli load-accident-exports EXPORTS OUT
    python -m tabforge.cli merge-accident-release EXPORTS TABLE [--base CLEAN]
    python -m tabforge.cli tree-job LINES OUT [--seed N]
    python -m tabforge.cli logistic-job LINES OUT [--seed N]
    python -m tabforge.cli forest-job PREPARED_CSV OUT [--seed N] [--mode indexed|scaled|pca|scaled_pca]
    python -m tabforge.cli save-severity-forest CLEAN MODEL --before YEAR [--seed N]
    python -m tabforge.cli predict-severity CLEAN MODEL OUT --year YEAR
    python -m tabforge.cli repeat-tree-job LINES OUT [--seeds 1,2,...]
    python -m tabforge.cli repeat-logistic-job LINES OUT [--seeds 1,2,...]
    python -m tabforge.cli repeat-forest-job PREPARED_CSV OUT [--seeds 1,2,...]
    python -m tabforge.cli save-scoring-model LINES MODEL [--seed N]
    python -m tabforge.cli stream-upsert-accidents SOURCE OUT
    python -m tabforge.cli stream-hourly-counts SOURCE OUT
    python -m tabforge.cli stream-features SOURCE OUT
    python -m tabforge.cli stream-class-counts SOURCE OUT
    python -m tabforge.cli stream-scoring SOURCE MODEL OUT
    python -m tabforge.cli stream-report-load SOURCE OUT

Outputs that already exist are an error unless ``--overwrite`` is given.
RAW is the raw accident table (Parquet, or CSV with a header when it ends in
``.csv``); LINES is the connection-line table (Parquet with line_no,
source_file, line) or a folder of text files.  EXPORTS is a folder of accident
CSV files, each with a header of its own, or a Parquet table of their lines.
A release is merged into TABLE, which starts with the clean table CLEAN (as
``ingest-accidents`` writes it) when it does not exist yet.  Classifier jobs write a text
run report under ``OUT/report``, append their metrics to ``OUT/metrics`` and
set aside unparseable input under ``OUT/rejects``.  Repeat jobs append every
run's rows (with its seed) to ``OUT/metrics`` and write ``OUT/summary``.

Stream commands read Parquet files arriving in SOURCE, keep their progress in
``OUT/checkpoint`` and process what is there, then stop; run them again (or
on a schedule) to pick up new files without repeating old ones.  MODEL is a
folder written by ``save-scoring-model`` (a saved logistic model and its
tuned cut-off).
"""

from __future__ import annotations

import argparse
import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.plans import accidents as A
from tabforge.plans import jobs as J
from tabforge.plans import releases as R
from tabforge.plans.severity_forest import fit_severity_forest, predict_severity, report_predictions
from tabforge.operators.summary import summarize_runs
from tabforge.presets import DEFAULT_SEED, REPEAT_SEEDS
from tabforge.session import materialize
from tabforge.sources.accident_exports import accident_export_errors, parse_accident_exports, rejected_exports
from tabforge.sources.accidents import ACCIDENT_SCHEMA, read_accident_csv
from tabforge.sources.connection_lines import connection_line_errors, read_labeled_text
from tabforge.sources.csv import write_headerless_csv
from tabforge.sources.run_reports import append_metric_rows, append_metrics, write_run_report
from tabforge.streaming import accidents as SA
from tabforge.streaming import connections as SC
from tabforge.streaming import reports as SR
from tabforge.streaming.common import read_folder_stream


# A first run on a large folder takes it in batches of so many files.
FILES_PER_BATCH = 1000


def _session() -> SparkSession:
    return SparkSession.builder.appName("tabforge").config("spark.ui.enabled", "false").getOrCreate()


def read_raw_accidents(spark: SparkSession, path: str) -> DataFrame:
    """Raw accidents from Parquet or from a CSV export with a header."""
    if path.lower().endswith(".csv"):
        return read_accident_csv(spark, path, schema=ACCIDENT_SCHEMA)
    return spark.read.parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Connection lines as ``(line_no, source_file, line)``.

    Parquet input carries its own line numbers.  Text files are numbered by
    position (partition order, then order within the partition), which is
    stable for the same files.
    """
    if path.lower().endswith(".parquet"):
        return spark.read.parquet(path)
    return read_labeled_text(spark, path)


def load_exports(spark: SparkSession, exports: str, out: str, mode: str = "errorifexists") -> None:
    """Write the accidents of CSV exports, the lines that cannot be read, and the files whose headers do not fit."""
    lines = read_lines(spark, exports)
    rejected_exports(lines).write.mode(mode).parquet(os.path.join(out, "rejected_files"))
    accident_export_errors(lines).write.mode(mode).parquet(os.path.join(out, "rejects"))
    parse_accident_exports(lines).write.mode(mode).parquet(os.path.join(out, "accidents"))


def merge_exports(spark: SparkSession, exports: str, table: str, base: str | None = None) -> None:
    """Merge CSV exports into an accident table; lines that cannot be merged go to ``TABLE/rejects``, one folder per release."""
    exported = parse_accident_exports(read_lines(spark, exports))
    release = R.release_accidents(exported)
    if base:
        R.start_table(spark.read.parquet(base).drop("start_year"), table)
    R.write_release(R.merge_release(R.read_released(spark, table), release), table)
    R.release_rejects(exported).write.parquet(os.path.join(table, "rejects", f"run={time.time_ns()}"))


def run_tree(spark: SparkSession, lines_path: str, out: str, seed: int, mode: str = "errorifexists") -> None:
    start = time.perf_counter()
    lines = read_lines(spark, lines_path)
    connection_line_errors(lines).write.mode(mode).parquet(os.path.join(out, "rejects"))
    run = J.fit_tree_job(J.connection_examples(lines), seed)
    wide = {r.split: r for r in J.tree_split_metrics(run).collect()}
    elapsed = J.elapsed_ms(start)
    write_run_report(
        spark,
        [
            f"Seed used: {seed}",
            f"Test Accuracy = {wide['test'].accuracy}",
            f"Test Error = {wide['test'].error}",
            f"Train Accuracy = {wide['train'].accuracy}",
            f"Train Error = {wide['train'].error}",
            f"Time taken(ms): {elapsed}",
        ],
        os.path.join(out, "report"),
        mode,
    )
    values = {(s, m): wide[s][m] for s in wide for m in ("n_rows", "accuracy", "error")}
    append_metrics(spark, J.TREE_JOB, seed, values, elapsed, os.path.join(out, "metrics"))


def run_logistic(spark: SparkSession, lines_path: str, out: str, seed: int, mode: str = "errorifexists") -> None:
    start = time.perf_counter()
    lines = read_lines(spark, lines_path)
    connection_line_errors(lines).write.mode(mode).parquet(os.path.join(out, "rejects"))
    run = J.fit_logistic_job(J.connection_examples(lines), seed)
    metrics = J.logistic_metrics(run)
    values = {r.metric: r.value for r in metrics.collect()}
    coef = run.model.coefficients.toArray()
    nz = [i for i, v in enumerate(coef) if v != 0.0]
    coef_indices = ",".join(str(i) for i in nz)
    coef_values = ",".join(repr(float(coef[i])) for i in nz)
    elapsed = J.elapsed_ms(start)
    write_run_report(
        spark,
        [
            f"Seed used: {seed}",
            f"Coefficients: ({len(coef)},[{coef_indices}],[{coef_values}])",
            f"Intercept: {values['intercept']}",
            f"Area Under ROC: {values['train_auc']}",
            f"Train Accuracy = {values['train_accuracy']}",
            f"Train Error = {1.0 - values['train_accuracy']}",
            f"Test Accuracy = {values['test_accuracy']}",
            f"Test Error = {1.0 - values['test_accuracy']}",
            f"Time taken(ms): {elapsed}",
        ],
        os.path.join(out, "report"),
        mode,
    )
    history = list(run.model.summary.objectiveHistory)
    spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double").write.mode(
        mode
    ).parquet(os.path.join(out, "objective_history"))
    by_split = {}
    for name, value in values.items():
        split, _, metric = name.partition("_")
        by_split[(split, metric) if split in ("train", "test") else ("all", name)] = value
    for split in ("train", "test"):
        by_split[split, "error"] = 1.0 - by_split[split, "accuracy"]
    append_metrics(spark, J.LOGISTIC_JOB, seed, by_split, elapsed, os.path.join(out, "metrics"))


def run_forest(
    spark: SparkSession, csv_path: str, out: str, seed: int, features: str, mode: str = "errorifexists"
) -> None:
    start = time.perf_counter()
    data = J.forest_input(J.read_severity_csv(spark, csv_path))
    run = J.fit_forest_job(data, seed, features)
    m = {(r.split, r.metric): r.value for r in J.forest_metrics(run).collect()}
    elapsed = J.elapsed_ms(start)
    write_run_report(
        spark,
        [
            f"Seed used: {seed}",
            f"Test Accuracy = {m[('test', 'accuracy')]}",
            f"Test Error = {m[('test', 'error')]}",
            f"Test Recall = {m[('test', 'weighted_recall')]}",
            f"Test Precision = {m[('test', 'weighted_precision')]}",
            f"Train Accuracy = {m[('train', 'accuracy')]}",
            f"Train Error = {m[('train', 'error')]}",
            f"Recall = {m[('train', 'weighted_recall')]}",
            f"Train Precision = {m[('train', 'weighted_precision')]}",
            f"Time taken(ms): {elapsed}",
        ],
        os.path.join(out, "report"),
        mode,
    )
    append_metrics(spark, J.FOREST_JOB, seed, m, elapsed, os.path.join(out, "metrics"))


def run_repeated(spark: SparkSession, kind: str, path: str, out: str, seeds: Sequence[int], mode: str) -> None:
    """Run one job over several seeds on one parsed input; keep every run and a summary."""
    if kind == "tree":
        runs = J.repeated_tree_metrics(J.connection_examples(read_lines(spark, path)), seeds)
        by = ["job", "split", "metric"]
    elif kind == "logistic":
        runs = J.repeated_logistic_metrics(J.connection_examples(read_lines(spark, path)), seeds)
        runs = runs.withColumn("split", F.lit("all"))
        by = ["job", "metric"]
    else:
        runs = J.repeated_forest_metrics(J.forest_input(J.read_severity_csv(spark, path)), seeds)
        by = ["job", "split", "metric"]
    runs = materialize(runs)
    append_metric_rows(runs, os.path.join(out, "metrics"))
    summarize_runs(runs, by).write.mode(mode).parquet(os.path.join(out, "summary"))


def run_stream(
    spark: SparkSession, kind: str, source: str, out: str, model: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Process every file now in ``source`` with one of the streaming jobs, resumable from ``out``."""
    stream = read_folder_stream(spark, source, files_per_batch)
    checkpoint = os.path.join(out, "checkpoint")
    if kind == "upsert-accidents":
        SA.upsert_accidents(stream, os.path.join(out, "clean"), os.path.join(out, "rejects"), checkpoint)
    elif kind == "hourly-counts":
        SA.hourly_distinct_counts(stream, os.path.join(out, "hourly"), checkpoint)
    elif kind == "features":
        SA.append_features(stream, os.path.join(out, "features"), checkpoint)
    elif kind == "class-counts":
        SC.count_classes(stream, os.path.join(out, "counts"), os.path.join(out, "errors"), checkpoint)
    elif kind == "scoring":
        SC.score_stream(stream, model, os.path.join(out, "scores"), os.path.join(out, "errors"), checkpoint)
    else:
        SR.load_reports(stream, os.path.join(out, "metrics"), checkpoint)


STREAMS = ("upsert-accidents", "hourly-counts", "features", "class-counts", "scoring", "report-load")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabforge")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("prepare-accidents", "ingest-accidents"):
        p = sub.add_parser(name)
        p.add_argument("raw")
        p.add_argument("out")
        p.add_argument("--overwrite", action="store_true", help="replace outputs that already exist")
    p = sub.add_parser("load-accident-exports")
    p.add_argument("exports")
    p.add_argument("out")
    p.add_argument("--overwrite", action="store_true", help="replace outputs that already exist")
    p = sub.add_parser("merge-accident-release")
    p.add_argument("exports")
    p.add_argument("table")
    p.add_argument("--base", help="clean accident table that a new TABLE starts with")
    for name in ("tree-job", "logistic-job", "forest-job"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("out")
        p.add_argument("--seed", type=int, default=DEFAULT_SEED)
        p.add_argument("--overwrite", action="store_true", help="replace outputs that already exist")
        if name == "forest-job":
            p.add_argument("--mode", default="indexed", choices=list(J.FOREST_MODES))
    for name in ("repeat-tree-job", "repeat-logistic-job", "repeat-forest-job"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("out")
        p.add_argument("--seeds", default=",".join(str(s) for s in REPEAT_SEEDS))
        p.add_argument("--overwrite", action="store_true", help="replace outputs that already exist")
    p = sub.add_parser("save-scoring-model")
    p.add_argument("input")
    p.add_argument("model")
    p.add_argument("--seed", type=int, default=DEFAULT_SEED)
    p = sub.add_parser("save-severity-forest")
    p.add_argument("clean")
    p.add_argument("model")
    p.add_argument("--before", type=int, required=True, help="learn from accidents of earlier years only")
    p.add_argument("--seed", type=int, default=DEFAULT_SEED)
    p = sub.add_parser("predict-severity")
    p.add_argument("clean")
    p.add_argument("model")
    p.add_argument("out")
    p.add_argument("--year", type=int, required=True)
    for name in STREAMS:
        p = sub.add_parser(f"stream-{name}")
        p.add_argument("source")
        if name == "scoring":
            p.add_argument("model")
        p.add_argument("out")
        p.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH, help="most files in one micro-batch")
    args = parser.parse_args(argv)
    mode = "overwrite" if getattr(args, "overwrite", False) else "errorifexists"
    spark = _session()
    if args.command == "prepare-accidents":
        write_headerless_csv(A.severity_training_table(read_raw_accidents(spark, args.raw)), args.out, mode)
    elif args.command == "ingest-accidents":
        raw = read_raw_accidents(spark, args.raw)
        A.accident_rejects(raw).write.mode(mode).parquet(os.path.join(args.out, "rejects"))
        A.write_clean_accidents(A.clean_accidents(raw), os.path.join(args.out, "clean"), mode)
    elif args.command == "load-accident-exports":
        load_exports(spark, args.exports, args.out, mode)
    elif args.command == "merge-accident-release":
        merge_exports(spark, args.exports, args.table, args.base)
    elif args.command == "tree-job":
        run_tree(spark, args.input, args.out, args.seed, mode)
    elif args.command == "logistic-job":
        run_logistic(spark, args.input, args.out, args.seed, mode)
    elif args.command == "forest-job":
        run_forest(spark, args.input, args.out, args.seed, args.mode, mode)
    elif args.command == "save-scoring-model":
        SC.save_run(J.fit_logistic_job(J.connection_examples(read_lines(spark, args.input)), args.seed), args.model)
    elif args.command == "save-severity-forest":
        fit_severity_forest(spark.read.parquet(args.clean).where(F.year("start_time") < args.before), args.model, args.seed)
    elif args.command == "predict-severity":
        predict_severity(spark.read.parquet(args.clean).where(F.year("start_time") == args.year), args.model).write.parquet(os.path.join(args.out, "predictions"))
        report_predictions(spark.read.parquet(os.path.join(args.out, "predictions")), os.path.join(args.out, "report"))
    elif args.command.startswith("repeat-"):
        seeds = [int(x) for x in args.seeds.split(",") if x.strip()]
        kind = args.command[len("repeat-"):-len("-job")]
        run_repeated(spark, kind, args.input, args.out, seeds, mode)
    else:
        kind = args.command[len("stream-"):]
        run_stream(spark, kind, args.source, args.out, getattr(args, "model", None), args.files_per_batch)


if __name__ == "__main__":
    main()
