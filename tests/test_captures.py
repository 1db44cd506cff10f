"""Saved tree, feature drift and accident hot spots against brute force on small inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabforge.plans import accidents, captures, jobs
from tabforge.sources.connection_lines import read_connection_lines


def test_saved_tree_predicts_as_the_fitted_one(spark, sf0001, tmp_path):
    path = str(tmp_path / "tree")
    captures.save_tree(jobs.fitted_tree(spark, sf0001, 42), path)
    loaded = captures.score_lines(read_connection_lines(spark, sf0001), path)
    columns = ["line_no", "predicted_label", "probability"]
    assert sorted(loaded.select(columns).collect()) == sorted(jobs.decision_tree_predictions(spark, sf0001).select(columns).collect())


def test_later_lines_keep_unseen_values(spark, sf0001):
    rows = captures.saved_tree_scoring(spark, sf0001).collect()
    assert len(rows) == captures.parse_connection_lines(captures.read_table(spark, sf0001, captures.LATER_LINES)).count() > 0
    assert all(r.predicted_label in ("0.0", "1.0") and 0 <= r.probability <= 1 for r in rows)
    classes = captures.attack_detection_by_class(spark, sf0001).collect()
    assert sum(r.n_rows for r in classes) == len(rows)
    assert {r.known for r in classes if r.cls == "normal"} == {True}
    assert {r.known for r in classes if r.cls in ("burst", "beacon")} <= {False}


def test_drift_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    old, new = rng.integers(0, 30, (200, 2)).astype(float), rng.integers(5, 40, (90, 2)).astype(float)
    table = lambda rows: spark.createDataFrame([(r.tolist(),) for r in rows], "features array<double>")
    found = {r.slot: r for r in captures.feature_drift(table(old), table(new), 2).collect()}
    for slot in (0, 1):
        a, b = old[:, slot], new[:, slot]
        assert found[slot].distance == pytest.approx(max(abs((a <= v).mean() - (b <= v).mean()) for v in np.r_[a, b]))
        assert (found[slot].mean_before, found[slot].mean_later) == pytest.approx((a.mean(), b.mean()))
        assert found[slot].unseen_share == pytest.approx(np.mean(~np.isin(b, a)))
    same = captures.feature_drift(table(old), table(old), 2).collect()
    assert {(r.distance, r.unseen_share) for r in same} == {(0.0, 0.0)}
    empty = captures.feature_drift(table(old), table(new[:0]), 2).collect()
    assert [(r.distance, r.mean_later, r.unseen_share) for r in empty] == [(None, None, None)] * 2


def test_hotspots_match_brute_force(spark):
    rng = np.random.default_rng(4)
    places = [(float(a), float(b), 2) for a, b in rng.normal((40, -80), 0.3, (300, 2))]
    schema = "start_lat double, start_lng double, severity int"
    counts = {}
    for lat, lng, _ in places:
        key = math.floor(lat * 10), math.floor(lng * 10)
        counts[key] = counts.get(key, 0) + 1
    n, mean, spread = len(counts), np.mean(list(counts.values())), np.std(list(counts.values()))
    rows = accidents.hotspots(spark.createDataFrame([*places, (None, 1.0, 4)], schema)).collect()
    assert {(r.lat_cell, r.lng_cell): r.accidents for r in rows} == counts
    for r in rows:
        near = [c for (i, j), c in counts.items() if abs(i - r.lat_cell) <= 1 and abs(j - r.lng_cell) <= 1]
        k = len(near)
        assert r.z == pytest.approx((sum(near) - mean * k) / (spread * math.sqrt((n * k - k * k) / (n - 1))))
    assert accidents.hotspots(spark.createDataFrame(places[:1], schema)).first().z is None
    assert accidents.hotspots(spark.createDataFrame([], schema)).count() == 0
