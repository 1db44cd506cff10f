"""Unfamiliar connections against a comparison with every normal row."""

import math

import numpy as np
import pytest

from tabforge.plans.unfamiliar import unfamiliar_connections, unfamiliar_rows
from tabforge.session import materialize


def test_scores_match_brute_force(spark):
    rng = np.random.default_rng(5)
    normal, later = rng.integers(0, 20, (150, 3)).astype(float), rng.integers(-3, 25, (60, 3)).astype(float)
    later[1] = later[0]
    schema = "line_no long, source_file string, features array<double>"
    table = lambda rows: spark.createDataFrame([(i // 2, "f", r.tolist()) for i, r in enumerate(rows)], schema)

    def rarities(row):
        fewer = np.minimum((normal <= row).sum(0), (normal >= row).sum(0))
        return [-math.log((m + 1) / (len(normal) + 1)) for m in fewer]

    usual = np.array([sum(rarities(r)) for r in normal])
    expected = []
    for i, row in enumerate(later):
        each = rarities(row)
        expected.append((i // 2, sum(each), each.index(max(each)), np.mean(usual >= sum(each) - 1e-9)))
    got = [(r.line_no, r.score, r.slot, r.alarm_rate) for r in unfamiliar_rows(table(normal), table(later)).collect()]
    order = lambda r: (r[0], round(r[1], 6), r[2])
    assert len(got) == len(expected)
    for a, b in zip(sorted(got, key=order), sorted(expected, key=order), strict=True):
        assert a == pytest.approx(b)

    alone = unfamiliar_rows(table(normal[:0]), table(later)).collect()
    assert {(r.score, r.slot, r.alarm_rate) for r in alone} == {(0.0, 0, None)}
    assert unfamiliar_rows(table(normal), table(later[:0])).count() == 0


def test_new_attacks_stand_out(spark, sf0001):
    rows = unfamiliar_connections(spark, sf0001).orderBy("score").collect()
    assert rows and rows[0].score >= 0
    assert all(a.alarm_rate >= b.alarm_rate for a, b in zip(rows, rows[1:], strict=False))


def test_rarest_slots_are_found_without_sorting_values(spark, monkeypatch):
    plans = []
    keep = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or materialize(df)
    monkeypatch.setattr("tabforge.plans.unfamiliar.materialize", keep)
    table = spark.createDataFrame([(1, "f", [1.0, 2.0]), (2, "f", [1.0, 3.0])], "line_no long, source_file string, features array<double>")
    unfamiliar_rows(table, table).collect()
    scores = next(p for p in plans if "score" in p)
    assert "HashAggregate" in scores and "SortAggregate" not in scores
