"""Isotonic regression and carried weather against plain computations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tabforge.plans.accidents import accident_ingest
from tabforge.plans.calibration import anomaly_probability_calibration, calibrate, calibration_errors, fit_isotonic
from tabforge.plans.carried_weather import accident_weather_carry_forward, carry_weather_forward
from tabforge.presets import WEATHER_MEASURES
from tests.conftest import tables


def isotonic(counts):
    """Fitted value of each score by the min-max formula over all stretches of scores."""
    sums = [(0, 0)]
    for _, pos, neg in counts:
        sums.append((sums[-1][0] + pos, sums[-1][1] + pos + neg))
    mean = lambda a, b: (sums[b][0] - sums[a][0]) / (sums[b][1] - sums[a][1])
    n = len(counts)
    return [max(min(mean(a, b) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)]


@pytest.mark.parametrize("per_range", [1000, 20, 7])
def test_isotonic_regression_in_ranges(spark, per_range):
    random.seed(per_range)
    counts = [(i / 100, random.randrange(i // 10 + 1), random.randrange(1, 12 - i // 15)) for i in range(120)]
    steps = fit_isotonic(spark.createDataFrame(random.sample(counts, 120), "threshold double, pos long, neg long"), per_range)
    scores = spark.createDataFrame([(c[0],) for c in counts] + [(-1.0,), (5.0,)], "probability double")
    got = {r.probability: r.calibrated for r in calibrate(scores, steps).collect()}
    want = isotonic(counts)
    assert [got[c[0]] for c in counts] == pytest.approx(want)
    assert (got[-1.0], got[5.0]) == (pytest.approx(want[0]), pytest.approx(want[-1]))
    assert [r.calibrated for r in calibrate(scores, steps.limit(0)).collect()] == [None] * 122


def test_calibrated_lines(spark):
    calibrated = anomaly_probability_calibration(spark, tables("sf0.01"))
    errors = {r.split: r for r in calibration_errors(calibrated).collect()}
    assert errors["train"].after <= errors["train"].before and errors["test"].after < errors["test"].before
    rows = sorted(calibrated.collect(), key=lambda r: r.probability)
    assert all(0 <= a.calibrated <= b.calibrated + 1e-12 <= 1 + 1e-9 for a, b in zip(rows, rows[1:]))
    train = [r for r in rows if r.split == "train"]
    assert sum(r.calibrated for r in train) == pytest.approx(sum(r.label for r in train))


@pytest.mark.parametrize("scale,per_range", [("sf0.01", 1_000_000), ("odd", 60), ("sf0.001", 100)])
def test_weather_carried_forward(spark, scale, per_range):
    clean = accident_ingest(spark, tables(scale)).collect()
    readings = defaultdict(lambda: defaultdict(list))
    for r in clean:
        for m in WEATHER_MEASURES:
            if r.airport_code is not None and r.weather_timestamp is not None and r[m] is not None:
                readings[r.airport_code, m][r.weather_timestamp].append(r[m])
    got = {r.id: r for r in carry_weather_forward(accident_ingest(spark, tables(scale)), per_range).collect()}
    assert len(got) == len(clean)
    for r in clean:
        used = []
        for m in WEATHER_MEASURES:
            want = r[m]
            earlier = [t for t in readings.get((r.airport_code, m), ()) if t <= r.start_time] if want is None else []
            if earlier:
                used.append(max(earlier))
                values = readings[r.airport_code, m][used[-1]]
                want = sum(values) / len(values)
            assert got[r.id][m] == pytest.approx(want), (r.id, m)
        assert got[r.id].oldest_reading == min(used, default=None)
    assert accident_weather_carry_forward(spark, tables(scale)).columns == ["id", "airport_code", "start_time", *WEATHER_MEASURES, "oldest_reading"]
