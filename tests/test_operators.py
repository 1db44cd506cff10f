"""DataFrame operators on small hand-built tables, checked against brute force."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.operators.cumulative import running_totals
from tabforge.operators.encode import frequency_rank_encode, impute_group_mean
from tabforge.operators.features import categorical_slots, fit_pca, fit_scaler, unit_sign, with_vector
from tabforge.operators.profile import long_value_counts, null_counts, token_vocabulary
from tabforge.operators.split import keyed_split, seeded_split
from tabforge.presets import WEATHER_TOKEN_SEPARATORS


def test_group_mean_fill_keeps_null_keys_and_empty_groups(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", None), ("b", None), (None, 5.0), (None, float("nan")), ("a", float("nan"))]
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "i int, k string, v double")
    out = {r.i: r.v for r in impute_group_mean(df, ["k"], ["v"]).collect()}
    assert out == {0: 1.0, 1: 3.0, 2: 2.0, 3: None, 4: 5.0, 5: None, 6: 2.0}


def test_frequency_rank_ties_by_value_and_null(spark):
    df = spark.createDataFrame([("R",), ("R",), ("L",), ("N",), (None,), ("A",)], "side string")
    out = [r.side for r in frequency_rank_encode(df, "side").orderBy(F.asc_nulls_last("side")).collect()]
    assert out == [0, 0, 1, 2, 3, None]


def test_token_vocabulary_keeps_empty_and_untrimmed_tokens(spark):
    df = spark.createDataFrame([("Partly Cloudy",), ("Light Freezing Fog",), ("Fair / Windy",), (None,),
                                ("Rain and Snow",), ("Blowing Sand ",)], "w string")
    tokens = {r.token for r in token_vocabulary(df, "w", WEATHER_TOKEN_SEPARATORS).collect()}
    assert tokens == {"", "Cloudy", "Light ", "Fog", "Fair", "Windy", "Rain", "Snow", "Sand "}


def test_null_counts_separate_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "x double, s string")
    out = {r.column_name: (r.rows, r.nulls, r.nans) for r in null_counts(df).collect()}
    assert out == {"x": (3, 1, 1), "s": (3, 1, 0)}


def test_long_value_counts_rank_ties(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("b", None), ("a", "y")], "c1 string, c2 string")
    out = {(r.column_name, r.value): (r.n, r.rank) for r in long_value_counts(df, ["c1", "c2"]).collect()}
    assert out == {("c1", "a"): (2, 1), ("c1", "b"): (2, 2), ("c2", "x"): (2, 1), ("c2", "y"): (1, 2)}


@pytest.mark.parametrize("rows_per_range", [1_000_000, 7])
def test_running_totals_match_brute_force(spark, rows_per_range):
    rnd = random.Random(3)
    values = sorted({round(rnd.random(), 3) for _ in range(120)})
    data = [(v, rnd.randint(0, 5), rnd.randint(0, 5)) for v in values]
    df = spark.createDataFrame(data, "t double, a long, b long")
    got = {r.t: (r.cum_a, r.cum_b, r.position) for r in running_totals(df, "t", ["a", "b"], True, rows_per_range).collect()}
    ordered = sorted(data, key=lambda x: -x[0])
    ca = list(itertools.accumulate(x[1] for x in ordered))
    cb = list(itertools.accumulate(x[2] for x in ordered))
    want = {x[0]: (ca[i], cb[i], i + 1) for i, x in enumerate(ordered)}
    assert got == want


def test_keyed_split_is_stable_and_independent_of_other_rows(spark):
    a = spark.range(0, 200).withColumnRenamed("id", "k")
    b = spark.range(0, 400).withColumnRenamed("id", "k").repartition(7)
    sa = {r.k: r.split for r in keyed_split(a, "k", 42).collect()}
    sb = {r.k: r.split for r in keyed_split(b, "k", 42).collect()}
    assert all(sa[k] == sb[k] for k in sa)
    assert 0.55 < sum(v == "train" for v in sb.values()) / 400 < 0.85


def test_categorical_slots_scaler_and_pca_small_rows(spark):
    rows = [[-1.0, 5.0, 7.0, 1.0], [0.0, 3.0, 7.0, 2.0], [2.0, 5.0, 7.0, 3.0], [2.0, 9.0, 7.0, 4.0]]
    df = spark.createDataFrame([(r,) for r in rows], "features array<double>")
    slots = {r.slot: r for r in categorical_slots(df, "features", 4, 3).collect()}
    assert slots[0].values == [0.0, -1.0, 2.0] and slots[0].categorical
    assert slots[2].values == [7.0] and slots[2].distinct_values == 1
    assert not slots[3].categorical and slots[3].values is None

    vec = with_vector(df, "features", "v")
    scaled = fit_scaler(vec, "v", "s").transform(vec).select("s").first()[0].toArray()
    assert scaled == pytest.approx([-0.6667, 1.9868, 0.0, 0.7746], abs=1e-4)

    model = fit_pca(vec, "v", "p", k=1)
    x = np.array(rows)
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    top = unit_sign(list(v[:, -1]))
    assert unit_sign(list(model.pc.toArray()[:, 0])) == pytest.approx(top, abs=1e-9)
    proj = sorted(float(np.dot(r, top)) for r in rows)
    assert proj == pytest.approx(sorted([4.1273, 3.2655, 6.1168, 9.8187]), abs=1e-3)
    assert math.isclose(float(model.explainedVariance[0]), w[-1] / w.sum(), rel_tol=1e-9)


@pytest.mark.parametrize("direct_limit", [2_000_000, 3])
def test_exact_percentile_disc_matches_brute_force(spark, monkeypatch, direct_limit):
    import tabforge.operators.quantiles as Q
    from tabforge.operators.quantiles import exact_percentile_disc

    monkeypatch.setattr(Q, "DIRECT_LIMIT", direct_limit)
    monkeypatch.setattr(Q, "PAIRS_PER_RANGE", 5)
    rnd = random.Random(11)
    rows = [("a", float(rnd.randint(0, 40))) for _ in range(101)]
    rows += [("b", float(rnd.randint(-5, 5))) for _ in range(60)] + [("b", None)]
    rows += [("c", 7.0)] * 30 + [("d", 1.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    for p in (0.5, 0.01, 0.99, 1.0):
        got = {r.g: r.v for r in exact_percentile_disc(df, ["g"], "v", p).collect()}
        want = {}
        for g in "abcd":
            vals = sorted(v for k, v in rows if k == g and v is not None)
            want[g] = vals[max(1, math.ceil(p * len(vals))) - 1]
        assert got == want, p


def test_seeded_split_follows_the_rows_alone(spark):
    df = spark.range(0, 300).selectExpr("id % 100 as k", "'x' as v")
    sides = lambda d, seed=7: {(r.k, r.split) for r in seeded_split(d, seed, ["k", "v"]).collect()}
    assert len(sides(df)) == 100 and {s for _, s in sides(df)} == {"train", "test"}
    assert sides(df.repartition(1)) == sides(df.repartition(4, "k")) == sides(df)
    assert sides(df, 8) != sides(df)
