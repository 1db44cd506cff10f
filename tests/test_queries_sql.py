"""Every query with a reference SQL statement matches it in DuckDB, row for row.

Runs at sf0.01 and on the small table copy with nulls, repeats and odd values.
"""

from __future__ import annotations

import pytest

from tabforge.plans import accidents as A
from tabforge.plans import accidents_sql as AS
from tabforge.plans import connections as C
from tabforge.plans import connections_sql as CS
from tabforge.plans import jobs as J
from tabforge.plans import reports as R
from tabforge.plans import reports_sql as RS
from tabforge.streaming import accidents as SA
from tabforge.streaming import connections as SC
from tabforge.streaming import reports as SR
from tests.conftest import tables
from tests.oracle import assert_same_rows

CASES = [
    (A.calendar_features, AS.CALENDAR_FEATURES_SQL),
    (A.group_mean_imputation, AS.GROUP_MEAN_IMPUTATION_SQL),
    (A.airport_month_weather_means, AS.AIRPORT_MONTH_WEATHER_MEANS_SQL),
    (A.wind_direction_flags, AS.WIND_DIRECTION_FLAGS_SQL),
    (A.weather_keyword_flags, AS.WEATHER_KEYWORD_FLAGS_SQL),
    (A.postal_code_numeric, AS.POSTAL_CODE_NUMERIC_SQL),
    (A.side_frequency_codes, AS.SIDE_FREQUENCY_CODES_SQL),
    (A.twilight_night_flags, AS.TWILIGHT_NIGHT_FLAGS_SQL),
    (A.severity_class_buckets, AS.SEVERITY_CLASS_BUCKETS_SQL),
    (A.road_flags_numeric, AS.ROAD_FLAGS_NUMERIC_SQL),
    (A.accident_null_counts, AS.ACCIDENT_NULL_COUNTS_SQL),
    (A.imputation_null_report, AS.IMPUTATION_NULL_REPORT_SQL),
    (A.severity_year_counts, AS.SEVERITY_YEAR_COUNTS_SQL),
    (A.severity_year_pivot, AS.SEVERITY_YEAR_PIVOT_SQL),
    (A.severity_value_counts, AS.SEVERITY_VALUE_COUNTS_SQL),
    (A.severity_share_by_year, AS.SEVERITY_SHARE_BY_YEAR_SQL),
    (A.category_value_counts, AS.CATEGORY_VALUE_COUNTS_SQL),
    (A.weather_condition_distinct, AS.WEATHER_CONDITION_DISTINCT_SQL),
    (A.weather_token_vocabulary, AS.WEATHER_TOKEN_VOCABULARY_SQL),
    (A.accident_repeat_report, AS.ACCIDENT_REPEAT_REPORT_SQL),
    (A.severity_by_weather_flag, AS.SEVERITY_BY_WEATHER_FLAG_SQL),
    (A.severity_by_hour_weekday, AS.SEVERITY_BY_HOUR_WEEKDAY_SQL),
    (A.severity_by_state_year, AS.SEVERITY_BY_STATE_YEAR_SQL),
    (A.top_airports_by_accidents, AS.TOP_AIRPORTS_BY_ACCIDENTS_SQL),
    (A.night_vs_day_severity, AS.NIGHT_VS_DAY_SEVERITY_SQL),
    (A.road_feature_severity_lift, AS.ROAD_FEATURE_SEVERITY_LIFT_SQL),
    (A.accident_duration_by_severity, AS.ACCIDENT_DURATION_BY_SEVERITY_SQL),
    (A.accidents_of_year, AS.ACCIDENTS_OF_YEAR_SQL),
    (A.accident_preview, AS.ACCIDENT_PREVIEW_SQL),
    (A.accident_weekly_severity_trend, AS.ACCIDENT_WEEKLY_SEVERITY_TREND_SQL),
    (A.accident_ingest, AS.ACCIDENT_INGEST_SQL),
    (A.accident_severity_prep, AS.ACCIDENT_SEVERITY_PREP_SQL),
    (A.accident_rejects_query, AS.ACCIDENT_REJECTS_SQL),
    (J.prepared_csv_roundtrip, AS.PREPARED_CSV_ROUNDTRIP_SQL),
    (C.connection_line_counts, CS.CONNECTION_LINE_COUNTS_SQL),
    (C.connection_lines_parse, CS.CONNECTION_LINES_PARSE_SQL),
    (C.connection_line_errors, CS.CONNECTION_LINE_ERRORS_SQL),
    (C.connection_label_index, CS.CONNECTION_LABEL_INDEX_SQL),
    (C.connection_categorical_slots, CS.CONNECTION_CATEGORICAL_SLOTS_SQL),
    (C.connection_feature_scaling, CS.CONNECTION_FEATURE_SCALING_SQL),
    (C.keyed_holdout_split, CS.KEYED_HOLDOUT_SPLIT_SQL),
    (C.connection_class_counts, CS.CONNECTION_CLASS_COUNTS_SQL),
    (C.connection_feature_summary, CS.CONNECTION_FEATURE_SUMMARY_SQL),
    (C.connection_repeat_records, CS.CONNECTION_REPEAT_RECORDS_SQL),
    (C.connection_label_conflicts, CS.CONNECTION_LABEL_CONFLICTS_SQL),
    (R.run_report_parse, RS.RUN_REPORT_PARSE_SQL),
    (R.run_report_baseline_summary, RS.RUN_REPORT_BASELINE_SUMMARY_SQL),
    (R.model_comparison_report, RS.MODEL_COMPARISON_REPORT_SQL),
    (R.run_report_coefficients, RS.RUN_REPORT_COEFFICIENTS_SQL),
    (R.coefficient_slot_stability, RS.COEFFICIENT_SLOT_STABILITY_SQL),
    (R.run_report_validation, RS.RUN_REPORT_VALIDATION_SQL),
    (SA.accident_stream_upsert, AS.ACCIDENT_INGEST_SQL),
    (SA.accident_stream_hourly_counts, AS.ACCIDENT_STREAM_HOURLY_COUNTS_SQL),
    (SA.accident_stream_features, AS.ACCIDENT_STREAM_FEATURES_SQL),
    (SC.connection_stream_class_counts, CS.CONNECTION_STREAM_CLASS_COUNTS_SQL),
    (SR.run_report_incremental_load, RS.RUN_REPORT_PARSE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_reference_sql(spark, scale, query, sql):
    folder = tables(scale)
    assert_same_rows(query(spark, folder), sql, folder)
