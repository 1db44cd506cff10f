"""Saved severity forest, penalty search and the common metrics table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabforge.plans import jobs as J
from tabforge.plans.accidents import accident_ingest
from tabforge.plans.penalty_search import logistic_penalty_search, search_penalty
from tabforge.plans.severity_forest import fit_severity_forest, predict_severity, prediction_metrics, severity_forest_next_year
from tabforge.sources.connection_lines import read_connection_lines
from tests.conftest import tables


def test_predictions_depend_on_their_own_accident_alone(spark, tmp_path):
    clean = accident_ingest(spark, tables("sf0.001")).cache()
    path = str(tmp_path / "forest")
    fit_severity_forest(clean.where("year(start_time) < 2021"), path)
    later = clean.where("year(start_time) = 2021")
    predicted = {r.id: tuple(r)[1:] for r in predict_severity(later, path).collect()}
    assert predicted
    assert all(0 <= confidence <= 1 for _, _, confidence in predicted.values())
    changed = min(predicted)
    # A side, an airport and a weather that the forest has never seen.
    odd = {"side": F.lit("X"), "airport_code": F.lit("NONE"), "temperature_f": F.lit(900.0), "city": F.lit("Elsewhere")}
    edited = later.withColumns({c: F.when(F.col("id") == changed, v).otherwise(F.col(c)) for c, v in odd.items()})
    again = {r.id: tuple(r)[1:] for r in predict_severity(edited, path).collect()}
    assert set(again) == set(predicted)
    assert {i: p for i, p in again.items() if i != changed} == {i: p for i, p in predicted.items() if i != changed}


def test_next_year_has_one_row_per_prepared_accident(spark):
    predicted = severity_forest_next_year(spark, tables("sf0.01"))
    metrics = prediction_metrics(predicted).first()
    rows = predicted.collect()
    assert len({r.id for r in rows}) == len(rows) == metrics.n_rows
    assert metrics.accuracy == pytest.approx(sum(r.severity_class == r.predicted_class for r in rows) / len(rows))


def test_best_penalty_is_found_without_the_test_lines(spark):
    folder = tables("sf0.001")
    rows = logistic_penalty_search(spark, folder).collect()
    assert sorted(r.rank for r in rows) == list(range(1, 10))
    ranked = sorted(rows, key=lambda r: r.rank)
    assert [(-r.mean_auc, -r.regularisation, -r.mixing) for r in ranked] == sorted((-r.mean_auc, -r.regularisation, -r.mixing) for r in rows)
    assert [r.rank for r in rows if r.test_auc is not None] == [1] and all(0 <= r.mean_auc <= 1 for r in rows)
    lines = read_connection_lines(spark, folder)
    tested = J.fitted_tree(spark, folder, 42).scored.where("split = 'test'").select("line_no")
    # Other classes on the test lines change the test area, not the search.
    spoiled = lines.join(tested.withColumn("test", F.lit(True)), "line_no", "left").withColumn(
        "line", F.when(F.col("test"), F.regexp_replace("line", "[^,]+$", "other")).otherwise(F.col("line"))
    )
    searched = search_penalty(spoiled.drop("test"), regularisations=(0.003, 0.3), mixings=(0.4,)).collect()
    before = {(r.regularisation, r.mixing): r.mean_auc for r in rows}
    assert all(r.mean_auc == pytest.approx(before[r.regularisation, r.mixing], abs=1e-9) for r in searched)
    assert all(r.mean_auc is None and r.test_auc is None for r in search_penalty(lines.limit(0)).collect())
