"""Approximate profiles checked against brute force on the whole table."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from tabforge.plans.accidents import accident_cardinality_estimates, weather_measure_quantiles
from tabforge.presets import WEATHER_MEASURES
from tabforge.sources.accidents import read_accidents
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, scale):
    folder = tables(scale)
    raw = read_accidents(spark, folder)
    got = weather_measure_quantiles(spark, folder).collect()
    measures = [*WEATHER_MEASURES, "wind_chill_f"]
    assert {r.measure for r in got} <= set(measures)
    for m in measures:
        values = sorted(
            r[0] for r in raw.select(m).collect() if r[0] is not None and not math.isnan(r[0])
        )
        rows = [r for r in got if r.measure == m]
        if not values:
            assert rows == []
            continue
        assert sorted(r.p for r in rows) == [0.01, 0.25, 0.5, 0.75, 0.99]
        n = len(values)
        for r in rows:
            assert r.n == n and r.value in values
            lo, hi = bisect.bisect_left(values, r.value), bisect.bisect_right(values, r.value)
            target = r.p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cardinality_estimates_within_five_percent(spark, scale):
    folder = tables(scale)
    raw = read_accidents(spark, folder)
    got = {r.column_name: r for r in accident_cardinality_estimates(spark, folder).collect()}
    text_columns = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    assert sorted(got) == sorted(text_columns)
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in text_columns]).first()
    counts = raw.agg(*[F.count(c).alias(c) for c in text_columns]).first()
    for c in text_columns:
        assert got[c].rows == counts[c]
        assert abs(got[c].estimate - exact[c]) <= 0.05 * exact[c]
