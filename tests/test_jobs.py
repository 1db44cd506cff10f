"""Invariants of the classifier jobs, whose fitted results have no exact expected value."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.plans import connections as C
from tabforge.plans import jobs as J
from tabforge.plans.accidents import accident_severity_prep
from tabforge.presets import SEVERITY_FEATURES


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_binary_jobs_on_each_scale(spark, scale):
    from tests.conftest import tables

    folder = tables(scale)
    tree = {r.split: r for r in J.connection_tree_job(spark, folder).collect()}
    logistic = {r.metric: r.value for r in J.connection_logistic_job(spark, folder).collect()}
    assert tree["train"].n_rows == logistic["train_rows"] and tree["test"].n_rows == logistic["test_rows"]
    valid = C.connection_lines_parse(spark, folder).count()
    assert tree["train"].n_rows + tree["test"].n_rows == valid
    assert 0.5 < tree["test"].accuracy <= 1.0 and 0.5 < logistic["train_auc"] <= 1.0


def test_tree_job_beats_majority_and_is_repeatable(spark, sf001):
    first = _by(J.connection_tree_job(spark, sf001).collect(), "split")
    again = _by(J.connection_tree_job(spark, sf001).collect(), "split")
    assert {k: (r.n_rows, r.accuracy) for k, r in first.items()} == {k: (r.n_rows, r.accuracy) for k, r in again.items()}
    for r in first.values():
        assert 0.0 <= r.accuracy <= 1.0 and r.error == pytest.approx(1 - r.accuracy)
    preds = J.decision_tree_predictions(spark, sf001)
    test = preds.where("split = 'test'")
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert first[("test",)].accuracy > majority
    per_split = preds.groupBy("split").agg(F.avg((F.col("prediction") == F.col("indexed_label")).cast("double")).alias("a"))
    for r in per_split.collect():
        assert r.a == pytest.approx(first[(r.split,)].accuracy)
    assert preds.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    index = {r.label_text: r.label_index for r in C.connection_label_index(spark, sf001).collect()}
    decoded = preds.select("prediction", "predicted_label").distinct().collect()
    assert all(index[r.predicted_label] == r.prediction for r in decoded)
    conf = J.tree_confusion_matrix(spark, sf001).groupBy("split").agg(F.sum("n").alias("n")).collect()
    assert {r.split: r.n for r in conf} == {k[0]: r.n_rows for k, r in first.items()}
    nodes = J.decision_tree_model_structure(spark, sf001).collect()
    assert nodes and nodes[0].node == 0 and any(n.leaf for n in nodes)


def test_logistic_job_curves_and_scores_agree(spark, sf001):
    metrics = {r.metric: r.value for r in J.connection_logistic_job(spark, sf001).collect()}
    assert 0.5 < metrics["train_auc"] <= 1.0
    roc = J.logistic_roc_curve(spark, sf001).orderBy("point").collect()
    area = sum((b.fpr - a.fpr) * (b.tpr + a.tpr) / 2 for a, b in zip(roc, roc[1:]))
    assert area == pytest.approx(metrics["train_auc"], abs=1e-9)
    assert all(b.fpr >= a.fpr and b.tpr >= a.tpr for a, b in zip(roc, roc[1:]))
    binned = J.logistic_binned_roc_auc(spark, sf001).first()
    assert abs(binned.auc - metrics["train_auc"]) < 0.01 and 2 <= binned.points <= 1002
    best = J.logistic_best_threshold(spark, sf001).collect()
    assert len(best) == 1 and best[0].threshold == metrics["best_threshold"]
    scores = J.logistic_scores(spark, sf001)
    got = {r.split: r for r in scores.groupBy("split").agg(
        F.avg((F.col("prediction_default") == F.col("label")).cast("double")).alias("d"),
        F.avg((F.col("prediction_tuned") == F.col("label")).cast("double")).alias("t"),
        F.count(F.lit(1)).alias("n"),
    ).collect()}
    assert got["train"].d == pytest.approx(metrics["train_accuracy"])
    assert got["test"].t == pytest.approx(metrics["test_accuracy"])
    assert got["train"].n == metrics["train_rows"] and got["test"].n == metrics["test_rows"]
    tree_rows = {r.split: r.n_rows for r in J.connection_tree_job(spark, sf001).collect()}
    assert tree_rows == {"train": metrics["train_rows"], "test": metrics["test_rows"]}
    coefs = J.logistic_coefficients(spark, sf001).collect()
    assert len(coefs) == 42 and coefs[0].term == "intercept"
    constant = {
        i for i, r in enumerate(
            C.connection_feature_summary(spark, sf001).groupBy("slot").agg(F.min("min"), F.max("max")).orderBy("slot").collect()
        ) if r[1] == r[2]
    }
    assert all(coefs[i + 1].value == 0.0 for i in constant)
    assert sum(not r.nonzero for r in coefs[1:]) >= 20
    assert sum(r.nonzero for r in coefs[1:]) == metrics["nonzero_coefficients"]
    assert coefs[0].value == pytest.approx(metrics["intercept"])
    history = [r.loss for r in J.logistic_objective_history(spark, sf001).orderBy("iteration").collect()]
    assert 1 <= len(history) <= 26 and all(b <= a * (1 + 1e-9) for a, b in zip(history, history[1:]))
    curve = J.logistic_f_measure_curve(spark, sf001)
    top = curve.orderBy(F.desc("f_measure"), F.desc("threshold")).first()
    assert top.threshold == metrics["best_threshold"]


def test_forest_job_metrics_are_consistent(spark, sf001):
    rows = J.accident_forest_job(spark, sf001).collect()
    m = {(r.split, r.metric): r.value for r in rows}
    prepared = accident_severity_prep(spark, sf001).count()
    assert m[("train", "n_rows")] + m[("test", "n_rows")] == prepared
    for split in ("train", "test"):
        assert m[(split, "weighted_recall")] == pytest.approx(m[(split, "accuracy")])
        assert m[(split, "error")] == pytest.approx(1 - m[(split, "accuracy")])
        assert 0 <= m[(split, "weighted_precision")] <= 1
    classes = J.forest_class_metrics(spark, sf001).collect()
    assert {r.split: r.accuracy for r in classes} == {s: pytest.approx(m[(s, "accuracy")]) for s in ("train", "test")}
    modes = J.forest_feature_mode_comparison(spark, sf001).collect()
    sizes = {}
    for r in modes:
        sizes.setdefault(r.split, set()).add(r.n_rows)
    assert all(len(v) == 1 for v in sizes.values()) and len(modes) == 8
    structure = J.forest_model_structure(spark, sf001)
    assert structure.select("tree").distinct().count() == 20


def test_repeated_holdout_equals_single_runs(spark, sf001):
    seeds = (1, 2)
    summary = _by(J.repeated_holdout_tree(spark, sf001, seeds).collect(), "split", "metric")
    single = [_by(J.connection_tree_job(spark, sf001, s).collect(), "split") for s in seeds]
    for split in ("train", "test"):
        vals = [r[(split,)].accuracy for r in single]
        row = summary[(split, "accuracy")]
        assert row.runs == 2 and row.mean == pytest.approx(np.mean(vals)) and row.sd == pytest.approx(np.std(vals, ddof=1))
        assert summary[(split, "error")].mean == pytest.approx(1 - row.mean)
    logistic = _by(J.repeated_holdout_logistic(spark, sf001, (1,)).collect(), "metric")
    alone = {r.metric: r.value for r in J.connection_logistic_job(spark, sf001, 1).collect()}
    assert all(logistic[(k,)].mean == pytest.approx(v) and logistic[(k,)].sd is None for k, v in alone.items())


def test_repeated_forest_equals_single_runs(spark, sf001):
    seeds = (1, 2)
    summary = _by(J.repeated_holdout_forest(spark, sf001, seeds).collect(), "split", "metric")
    single = [{(r.split, r.metric): r.value for r in J.accident_forest_job(spark, sf001, s).collect()} for s in seeds]
    assert {m for _, m in summary} == {"accuracy", "error", "weighted_recall", "weighted_precision"}
    for key, row in summary.items():
        values = [m[key] for m in single]
        assert row.runs == 2 and row.mean == pytest.approx(np.mean(values)) and row.sd == pytest.approx(np.std(values, ddof=1))
        assert (row.min, row.max) == pytest.approx((min(values), max(values)))


def test_pca_loadings_match_numpy(spark, sf001):
    loadings = J.accident_pca_loadings(spark, sf001).orderBy("slot").collect()
    assert [r.feature for r in loadings] == SEVERITY_FEATURES
    vec = np.array([r.loading for r in loadings])
    assert np.linalg.norm(vec) == pytest.approx(1.0)
    x = np.array(accident_severity_prep(spark, sf001).select(*SEVERITY_FEATURES).collect(), dtype=float)
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    top = v[:, -1] * np.sign(v[np.argmax(np.abs(v[:, -1])), -1])
    assert vec == pytest.approx(top, abs=1e-6)
    assert loadings[0].explained == pytest.approx(w[-1] / w.sum(), rel=1e-6)


def test_forest_feature_importances_sum_to_one(spark, sf001):
    rows = J.forest_feature_importances(spark, sf001, seeds=(1, 2)).collect()
    assert [r.feature for r in sorted(rows, key=lambda r: r.slot)] == SEVERITY_FEATURES
    assert all(r.runs == 2 and r.min <= r.mean_importance <= r.max for r in rows)
    assert sum(r.mean_importance for r in rows) == pytest.approx(1.0)


def test_tree_indexers_fitted_on_training_rows_only(spark, sf001):
    examples = J.load_connection_examples(spark, sf001)
    run = J.fit_tree_job(examples, 42, fit_on="train")
    test = run.scored.where("split = 'test'")
    acc = test.agg(F.avg((F.col("prediction") == F.col("indexed_label")).cast("double"))).first()[0]
    default = {r.split: r.accuracy for r in J.connection_tree_job(spark, sf001).collect()}
    assert acc > 0.9 and abs(acc - default["test"]) < 0.05
    with pytest.raises(ValueError):
        J.fit_tree_job(examples, 42, fit_on="test")


def test_forest_fitted_on_training_rows_only(spark, sf001):
    data = J.load_forest_input(spark, sf001)
    run = J.fit_forest_job(data, 42, "indexed", fit_on="train")
    m = {(r.split, r.metric): r.value for r in J.forest_metrics(run).collect()}
    default = {(r.split, r.metric): r.value for r in J.accident_forest_job(spark, sf001).collect()}
    assert m[("test", "n_rows")] == default[("test", "n_rows")]
    assert m[("test", "weighted_recall")] == pytest.approx(m[("test", "accuracy")])
    assert abs(m[("test", "accuracy")] - default[("test", "accuracy")]) < 0.05


def test_forest_confusion_matrix_agrees_with_metrics(spark, sf001):
    conf = J.forest_confusion_matrix(spark, sf001).collect()
    m = {(r.split, r.metric): r.value for r in J.accident_forest_job(spark, sf001).collect()}
    for split in ("train", "test"):
        rows = [r for r in conf if r.split == split]
        total = sum(r.n for r in rows)
        assert total == m[(split, "n_rows")]
        assert sum(r.n for r in rows if r.label == r.predicted) / total == pytest.approx(m[(split, "accuracy")])
        assert {r.label for r in rows} <= {1.0, 2.0, 3.0}


def test_tree_feature_importances_sum_to_one(spark, sf001):
    rows = J.tree_feature_importances(spark, sf001).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(41))
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    used = {r.slot for r in J.decision_tree_model_structure(spark, sf001).collect() if r.slot is not None}
    assert {r.slot for r in rows if r.importance > 0} <= used


def test_forests_of_several_seeds_share_one_table_of_indexed_examples(spark, sf001):
    data = J.load_forest_input(spark, sf001)
    J.fit_forest_job(data, 1)
    held = data.examples("indexed")
    assert held.storageLevel.useMemory and data.examples("indexed") is held
    assert held.columns == ["row_hash", "indexed_label", "indexed"]


def test_logistic_metrics_agree_with_every_scored_row(spark, sf001):
    run = J.logistic_run(spark, sf001)
    rows = run.scored.select("split", "label", "probability_1").collect()
    train = [r.label == (r.probability_1 >= 0.5) for r in rows if r.split == "train"]
    test = [r.label == (r.probability_1 >= run.threshold) for r in rows if r.split == "test"]
    metrics = J.logistic_metrics(run)
    found = {r.metric: r.value for r in metrics.collect()}
    assert (found["train_rows"], found["test_rows"]) == (len(train), len(test))
    assert found["train_accuracy"] == pytest.approx(sum(train) / len(train))
    assert found["test_accuracy"] == pytest.approx(sum(test) / len(test))
    # Only test rows are scored for it.
    plan = metrics._jdf.queryExecution().optimizedPlan().toString()
    assert any("Filter" in line and "md5(" in line for line in plan.splitlines())
