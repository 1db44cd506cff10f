"""Preparation and ingest rules on accident rows built from a few real rows with edits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabforge.functions.datetime import parse_wallclock
from tabforge.plans.accidents import accident_rejects, clean_accidents, severity_rows, severity_training_table
from tabforge.presets import SEVERITY_FEATURES, WEATHER_MEASURES
from tabforge.session import materialize
from tabforge.sources.accidents import read_accidents
from tests.conftest import tables


@pytest.fixture(scope="module")
def sample(spark):
    return read_accidents(spark, tables("sf0.001")).orderBy("id").limit(40).cache()


def test_preparation_fails_on_an_unparseable_start_time(sample):
    # The edited start time below is made up for the test.
    broken = sample.withColumn(
        "start_time", F.when(F.col("id") == sample.first().id, F.lit("2020-02-30 10:00:00")).otherwise(F.col("start_time"))
    )
    with pytest.raises(Exception):
        severity_training_table(broken).collect()
    ok = severity_training_table(sample)
    assert ok.columns == [*SEVERITY_FEATURES, "severity"]
    assert ok.count() > 0


def test_a_bad_start_time_counts_even_in_a_row_that_would_be_dropped(sample):
    # Without airport and postal code the row would not reach the table; its time is made up for the test.
    lost = sample.limit(1).withColumns({"start_time": F.lit("bad"), "airport_code": F.lit(None).cast("string"), "zipcode": F.lit(None).cast("string")})
    with pytest.raises(ValueError, match="unparseable start_time: bad"):
        severity_training_table(sample.union(lost))


def test_ingest_rules_trim_nan_and_rejects(sample):
    ids = [r.id for r in sample.select("id").collect()]
    first, second = ids[0], ids[1]
    # Edited values below are made up for the test.
    edited = (
        sample.withColumn("city", F.when(F.col("id") == first, F.lit("  Spaced  City \t")).otherwise(F.col("city")))
        .withColumn("street", F.when(F.col("id") == first, F.lit("   ")).otherwise(F.col("street")))
        .withColumn("temperature_f", F.when(F.col("id") == first, F.lit(float("nan"))).otherwise(F.col("temperature_f")))
        .withColumn("severity", F.when(F.col("id") == second, F.lit(7)).otherwise(F.col("severity")))
    )
    bad_end = sample.limit(1).withColumn("id", F.lit("A-bad")).withColumn("end_time", F.lit("soon"))
    copies = edited.where(F.col("id").isin(ids[:5]))
    raw = edited.unionByName(bad_end).unionByName(copies)
    rows = clean_accidents(raw).collect()
    clean = {r.id: r for r in rows}
    assert len(rows) == len(clean) == len(set(ids)) - 1
    assert clean[first].city == "Spaced  City" and clean[first].street is None
    assert clean[first].temperature_f is None
    assert "A-bad" not in clean and second not in clean
    rejects = {r.id: r.reason for r in accident_rejects(raw).collect()}
    assert rejects == {"A-bad": "bad_end_time", second: "bad_severity"}


def test_rows_are_dropped_before_flags_are_derived(sample):
    means = sample.select("airport_code", F.month("start_time").alias("Month"), *[F.lit(1.0).alias(f"_fill_{m}") for m in WEATHER_MEASURES])
    rows = severity_rows(sample.withColumn("ts", parse_wallclock("start_time")), means.distinct())
    plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
    checks = [line for line in plan if "Filter " in line]
    assert checks and not any("Contains(" in line for line in checks)
    assert sum(line.count("RLIKE(") for line in checks) <= 1


def test_weather_means_are_found_without_sorting_the_accidents(sample, monkeypatch):
    plans = []
    keep = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or materialize(df)
    monkeypatch.setattr("tabforge.plans.accidents.materialize", keep)
    severity_training_table(sample)
    assert "HashAggregate" in plans[0] and "SortAggregate" not in plans[0]
