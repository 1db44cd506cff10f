"""Cross-checks against MLlib's own evaluators and indexers, and plan checks of the queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tabforge.operators.features import fit_label_index
from tabforge.plans import accidents as A
from tabforge.plans import connections as C
from tabforge.plans import reports as R
from tests.conftest import tables


def test_label_index_orders_numbers_by_count_then_text(spark):
    df = spark.createDataFrame([(3.0,), (1.0,), (2.0,), (2.0,), (10.0,)], "label double")
    assert list(fit_label_index(df, "label", "i").labels) == ["2.0", "1.0", "10.0", "3.0"]


PLANNED = [
    A.calendar_features, A.group_mean_imputation, A.wind_direction_flags, A.weather_keyword_flags,
    A.postal_code_numeric, A.side_frequency_codes, A.accident_null_counts, A.category_value_counts,
    A.weather_token_vocabulary, A.accident_repeat_report, A.severity_by_weather_flag, A.top_airports_by_accidents,
    A.road_feature_severity_lift, A.accident_duration_by_severity, A.weather_measure_quantiles,
    A.accident_cardinality_estimates, A.accident_ingest, A.accident_severity_prep, A.accident_weekly_severity_trend,
    C.connection_lines_parse, C.connection_line_errors, C.connection_categorical_slots, C.connection_feature_summary,
    C.connection_label_conflicts, R.run_report_parse, R.run_report_validation, R.coefficient_slot_stability,
]


@pytest.mark.parametrize("query", PLANNED, ids=[q.__name__ for q in PLANNED])
def test_plans_run_no_python_per_row(spark, query):
    plan = query(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_and_column_pruning_reach_the_scan(spark):
    plan = _plan(A.accidents_of_year(spark, tables("sf0.001"), 2019))
    assert "StringStartsWith(start_time,2019-)" in plan
    narrow = _plan(A.severity_by_state_year(spark, tables("sf0.001")))
    schema = narrow[narrow.index("ReadSchema: struct<") + len("ReadSchema: struct<") :].split(">")[0]
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["severity", "start_time", "state"]


def test_lookup_joins_broadcast_after_size_check(spark):
    plan = _plan(A.group_mean_imputation(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
