"""Parsing of connection lines and run reports, and the CSV hand-over, on built rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabforge.sources.connection_lines import connection_line_errors, parse_connection_lines
from tabforge.sources.run_reports import parse_run_reports, with_report_fields

GOOD = ",".join(["1"] * 40 + ["0.25"])


def _lines(spark, lines):
    return spark.createDataFrame(
        [(i, "capture.csv", line) for i, line in enumerate(lines)], "line_no long, source_file string, line string"
    )


def test_connection_lines_parse_and_quarantine_cover_every_line(spark):
    lines = [
        GOOD + ",normal",
        GOOD + ",Normal",
        GOOD + ",normal ",
        GOOD + ",flood.",
        GOOD + ",1e3",
        "",
        GOOD,
        GOOD + ",normal,extra",
        ",".join(["1"] * 5 + ["?"] + ["1"] * 35) + ",normal",
        ",".join(["1"] * 2 + [""] + ["1"] * 38) + ",normal",
        GOOD + ",",
        ",".join(["-1.5e-3"] * 41) + ",probe",
        ",".join(["1."] + ["1"] * 40) + ",probe",
    ]
    df = _lines(spark, lines)
    parsed = {r.line_no: r for r in parse_connection_lines(df).collect()}
    errors = {r.line_no: r for r in connection_line_errors(df).collect()}
    assert set(parsed) | set(errors) == set(range(len(lines)))
    assert not set(parsed) & set(errors)
    assert [parsed[i].label for i in range(5)] == [0.0, 1.0, 1.0, 1.0, 1.0]
    assert parsed[2].cls == "normal " and parsed[4].cls == "1e3"
    assert parsed[0].features[-1] == 0.25 and len(parsed[0].features) == 41
    assert parsed[11].features[0] == pytest.approx(-0.0015)
    assert (errors[5].reason, errors[5].fields, errors[5].bad_field) == ("empty_line", 1, None)
    assert (errors[6].reason, errors[6].fields) == ("wrong_width", 41)
    assert (errors[7].reason, errors[7].fields) == ("wrong_width", 43)
    assert (errors[8].reason, errors[8].bad_field) == ("bad_number", 6)
    assert (errors[9].reason, errors[9].bad_field) == ("bad_number", 3)
    assert errors[10].reason == "empty_class"
    assert (errors[12].reason, errors[12].bad_field) == ("bad_number", 1)


# Report bodies below are made up for the test.
REPORTS = [
    (1, "results/lr_run_1/part-00000",
     "Seed used: -42\nCoefficients: (41,[3,11],[-8.6E-4,-0.5])\nIntercept: 0.5\nArea Under ROC: 0.9\n"
     "Train Accuracy = 0.8\nTrain Error = 0.2\nTest Accuracy = 0.75\nTest Error = 0.25\nTime taken(ms): 1000\n"),
    (2, "results/dt_run_2/part-00000",
     "Seed used=7\r\nTest Accuracy=0.9\r\nTest Accuracy=0.1\r\nTest Error=oops\r\nnoise line\r\n"),
    (3, "results/xx_run/part-00000", "Seed used: 1.5\nTrain Accuracy: 1.2\n"),
    (4, "results/lr_run_4/part-00000", "Seed used: 3\nCoefficients: (41,[1,2],[0.5])\n"),
]


def test_run_report_parse_rules(spark):
    df = spark.createDataFrame([(i, p, None, b) for i, p, b in REPORTS],
                               "report_id long, path string, written_at timestamp, body string")
    rows = {(r.report_id, r.split, r.metric): r for r in parse_run_reports(df).collect()}
    assert rows[(1, "all", "intercept")].value == 0.5 and rows[(1, "all", "intercept")].seed == -42
    assert rows[(1, "train", "auc")].job == "logistic_regression"
    assert rows[(2, "test", "accuracy")].value == 0.9 and rows[(2, "test", "accuracy")].seed == 7
    assert (2, "test", "error") not in rows
    assert rows[(3, "train", "accuracy")].job is None and rows[(3, "train", "accuracy")].seed is None
    fields = {r.report_id: r for r in with_report_fields(df).collect()}
    assert fields[1].coef_indices == [3, 11] and fields[1].coef_values == [-0.00086, -0.5]
    assert fields[4].coef_indices is None


def test_run_report_validation_finds_each_problem(spark):
    from tabforge.plans.reports import report_problems

    good_tree = (
        "Seed used: 1\nTest Accuracy = 0.9\nTest Error = 0.1\nTrain Accuracy = 0.8\nTrain Error = 0.2\n"
        "Time taken(ms): 10\n"
    )
    # Report bodies below are made up for the test.
    bodies = [
        (1, "results/dt_a/part-00000", good_tree),
        (2, "results/dt_b/part-00000", good_tree),
        (3, "results/zz_c/part-00000", "Test Accuracy = 0.9\nTest Error = 0.1\n"),
        (4, "results/lr_d/part-00000", "Seed used: x\nTest Accuracy = 1.5\nTest Error = 0.5\nArea Under ROC: 0.9\n"),
        (5, "results/rf_e/part-00000", good_tree.replace("Seed used: 1", "Seed used: 5") + "Recall = 0.8\n"),
    ]
    df = spark.createDataFrame([(i, p, None, b) for i, p, b in bodies],
                               "report_id long, path string, written_at timestamp, body string")
    found = {(r.report_id, r.problem, r.detail) for r in report_problems(df).collect()}
    assert (2, "repeated_body", None) in found and not any(r[0] == 1 for r in found)
    assert (3, "unknown_job", None) in found and (3, "no_seed", None) in found
    assert (3, "missing_metric", "Train Accuracy") in found
    assert not any(r[0] == 3 and r[2] in ("Intercept", "Test Recall") for r in found)
    assert (4, "no_seed", None) in found and (4, "out_of_range", "Test Accuracy") in found
    assert (4, "error_mismatch", "test") in found
    assert {(4, "missing_metric", n) for n in ("Coefficients", "Intercept", "Time taken(ms)")} <= found
    assert (4, "missing_metric", "Area Under ROC") not in found
    assert {(5, "missing_metric", n) for n in ("Test Recall", "Test Precision", "Train Precision")} <= found
    assert (5, "missing_metric", "Recall") not in found
