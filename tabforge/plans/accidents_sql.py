"""Reference SQL (DuckDB dialect) stating what the accident queries return.

Each constant is a complete query over a view ``accidents`` of the raw
table; tests run it in DuckDB and compare its rows with the Spark plan's.
"""

from __future__ import annotations

from tabforge.presets import (
    KEPT_ROAD_FLAGS,
    MONTH_OFFSETS,
    ROAD_FLAGS,
    TWILIGHT_COLUMNS,
    WEATHER_MEASURES,
)
from tabforge.sources.accidents import ACCIDENT_COLUMNS

_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
    "(\\.[0-9]{{1,9}})?') THEN TRY_CAST({c} AS TIMESTAMP) END"
)


def _ts(c: str) -> str:
    return _TS.format(c=c)


_OFFSETS = "[" + ", ".join(str(v) for v in MONTH_OFFSETS) + "]"

_CALENDAR = f"""
    CAST(year(ts) AS INTEGER) AS "Year",
    CAST(month(ts) AS INTEGER) AS "Month",
    CAST(isodow(ts) - 1 AS INTEGER) AS "Weekday",
    CAST({_OFFSETS}[month(ts)] + day(ts) AS INTEGER) AS "Day",
    CAST(hour(ts) AS INTEGER) AS "Hour"
"""

CALENDAR_FEATURES_SQL = f"""
WITH t AS (SELECT id, {_ts('start_time')} AS ts FROM accidents)
SELECT id, ts, {_CALENDAR} FROM t
"""

_CLEAN_MEASURES = ",\n    ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in WEATHER_MEASURES)
_MEANS = ",\n    ".join(
    f"CAST(sum(CAST({m} AS DECIMAL(38,12))) AS DOUBLE) / count({m}) AS mean_{m}" for m in WEATHER_MEASURES
)
_FILLED = ",\n    ".join(f"coalesce(t.{m}, g.mean_{m}) AS {m}" for m in WEATHER_MEASURES)

_MEASURE_TABLE = f"""
t AS (
  SELECT id, airport_code, CAST(month({_ts('start_time')}) AS INTEGER) AS "Month",
    {_CLEAN_MEASURES}
  FROM accidents
),
g AS (
  SELECT airport_code, "Month", count(*) AS rows,
    {_MEANS}
  FROM t WHERE airport_code IS NOT NULL AND "Month" IS NOT NULL
  GROUP BY airport_code, "Month"
)
"""

AIRPORT_MONTH_WEATHER_MEANS_SQL = f"""
WITH {_MEASURE_TABLE}
SELECT airport_code, "Month", CAST(rows AS BIGINT) AS rows, {", ".join(f"mean_{m}" for m in WEATHER_MEASURES)} FROM g
"""

GROUP_MEAN_IMPUTATION_SQL = f"""
WITH {_MEASURE_TABLE}
SELECT t.id, t.airport_code, t."Month",
    {_FILLED}
FROM t LEFT JOIN g ON t.airport_code = g.airport_code AND t."Month" = g."Month"
"""

IMPUTATION_NULL_REPORT_SQL = f"""
WITH {_MEASURE_TABLE},
f AS (
  SELECT {_FILLED}
  FROM t LEFT JOIN g ON t.airport_code = g.airport_code AND t."Month" = g."Month"
),
before AS (
  SELECT {", ".join(f"count(*) FILTER (WHERE {m} IS NULL OR isnan({m})) AS b_{m}" for m in WEATHER_MEASURES)}
  FROM accidents
),
after AS (
  SELECT {", ".join(f"count(*) FILTER (WHERE {m} IS NULL) AS a_{m}" for m in WEATHER_MEASURES)}
  FROM f
)
{" UNION ALL ".join(f"SELECT '{m}' AS measure, CAST(b_{m} AS BIGINT) AS missing_before, CAST(a_{m} AS BIGINT) AS missing_after FROM before, after" for m in WEATHER_MEASURES)}
"""

WIND_DIRECTION_FLAGS_SQL = """
WITH t AS (
  SELECT id, wind_direction,
    CASE WHEN wind_direction IN ('NNE', 'NNW') THEN 'North'
         WHEN wind_direction IN ('ENE', 'ESE') THEN 'East'
         WHEN wind_direction IN ('SSE', 'SSW') THEN 'South'
         WHEN wind_direction IN ('WNW', 'WSW') THEN 'West'
         WHEN wind_direction = 'VAR' THEN 'Variable'
         ELSE wind_direction END AS wind
  FROM accidents
)
SELECT id, wind_direction, wind,
  CASE WHEN contains(lower(wind), 'north') THEN 1.0 ELSE 0.0 END AS "North",
  CASE WHEN contains(lower(wind), 'east') THEN 1.0 ELSE 0.0 END AS "East",
  CASE WHEN contains(lower(wind), 'south') THEN 1.0 ELSE 0.0 END AS "South",
  CASE WHEN contains(lower(wind), 'west') THEN 1.0 ELSE 0.0 END AS "West",
  CASE WHEN contains(lower(wind), 'variable') THEN 1.0 ELSE 0.0 END AS "Variable",
  CASE WHEN contains(lower(wind), 'calm') THEN 1.0 ELSE 0.0 END AS "Calm"
FROM t
"""

_WEATHER_FLAGS = """
  CASE WHEN regexp_matches(lower(weather_condition), 'clear|fair') THEN 1.0 ELSE 0.0 END AS "Clear",
  CASE WHEN regexp_matches(lower(weather_condition), 'cloud|overcast') THEN 1.0 ELSE 0.0 END AS "Cloudy",
  CASE WHEN regexp_matches(lower(weather_condition), 'rain') THEN 1.0 ELSE 0.0 END AS "Raining",
  CASE WHEN regexp_matches(lower(weather_condition), 'heavy rain|storm') THEN 1.0 ELSE 0.0 END AS "Heavy_Rain",
  CASE WHEN regexp_matches(lower(weather_condition), 'snow|sleet|ice') THEN 1.0 ELSE 0.0 END AS "Snowing",
  CASE WHEN regexp_matches(lower(weather_condition), 'heavy snow|heavy sleet|heavy ice pellets|snow showers|squalls')
       THEN 1.0 ELSE 0.0 END AS "Heavy_Snow",
  CASE WHEN regexp_matches(lower(weather_condition), 'fog') THEN 1.0 ELSE 0.0 END AS "Fog"
"""

WEATHER_KEYWORD_FLAGS_SQL = f"""
SELECT id, weather_condition, {_WEATHER_FLAGS} FROM accidents
"""

POSTAL_CODE_NUMERIC_SQL = """
SELECT id, zipcode, TRY_CAST(regexp_extract(zipcode, '^[0-9]+') AS INTEGER) AS zip_code FROM accidents
"""

SIDE_FREQUENCY_CODES_SQL = """
WITH c AS (
  SELECT side, CAST(row_number() OVER (ORDER BY count(*) DESC, side) - 1 AS INTEGER) AS side_code
  FROM accidents WHERE side IS NOT NULL GROUP BY side
)
SELECT a.id, a.side, c.side_code FROM accidents a LEFT JOIN c ON a.side = c.side
"""

TWILIGHT_NIGHT_FLAGS_SQL = """
SELECT id,
  CASE WHEN contains(lower(sunrise_sunset), 'night') THEN 1 ELSE 0 END AS sunrise_sunset,
  CASE WHEN contains(lower(civil_twilight), 'night') THEN 1 ELSE 0 END AS civil_twilight,
  CASE WHEN contains(lower(nautical_twilight), 'night') THEN 1 ELSE 0 END AS nautical_twilight,
  CASE WHEN contains(lower(astronomical_twilight), 'night') THEN 1 ELSE 0 END AS astronomical_twilight
FROM accidents
"""

SEVERITY_CLASS_BUCKETS_SQL = """
SELECT id, severity,
  CASE WHEN severity IN (1, 2) THEN 'Moderate' WHEN severity = 3 THEN 'Major' WHEN severity = 4 THEN 'Severe'
       ELSE CAST(severity AS VARCHAR) END AS severity_class
FROM accidents
"""

ROAD_FLAGS_NUMERIC_SQL = f"""
SELECT id, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in ROAD_FLAGS)} FROM accidents
"""

SEVERITY_YEAR_COUNTS_SQL = f"""
WITH t AS (SELECT severity, CAST(year({_ts('start_time')}) AS INTEGER) AS "Year" FROM accidents)
SELECT severity, "Year", count(*) AS n FROM t
WHERE severity IS NOT NULL AND "Year" IS NOT NULL GROUP BY severity, "Year"
"""

SEVERITY_YEAR_PIVOT_SQL = f"""
WITH t AS (SELECT severity, CAST(year({_ts('start_time')}) AS INTEGER) AS "Year" FROM accidents)
SELECT "Year",
  CAST(nullif(count(*) FILTER (WHERE severity = 1), 0) AS BIGINT) AS severity_1,
  CAST(nullif(count(*) FILTER (WHERE severity = 2), 0) AS BIGINT) AS severity_2,
  CAST(nullif(count(*) FILTER (WHERE severity = 3), 0) AS BIGINT) AS severity_3,
  CAST(nullif(count(*) FILTER (WHERE severity = 4), 0) AS BIGINT) AS severity_4
FROM t WHERE "Year" IS NOT NULL AND severity BETWEEN 1 AND 4 GROUP BY "Year"
"""

SEVERITY_VALUE_COUNTS_SQL = """
SELECT severity, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, severity) AS INTEGER) AS rank
FROM accidents WHERE severity IS NOT NULL GROUP BY severity
"""

SEVERITY_SHARE_BY_YEAR_SQL = f"""
WITH t AS (SELECT severity, CAST(year({_ts('start_time')}) AS INTEGER) AS "Year" FROM accidents),
c AS (
  SELECT "Year", severity, count(*) AS n FROM t
  WHERE "Year" BETWEEN 2016 AND 2021 AND severity IS NOT NULL GROUP BY "Year", severity
)
SELECT "Year", severity, n, n / sum(n) OVER (PARTITION BY "Year") AS share FROM c
"""

CATEGORY_VALUE_COUNTS_SQL = """
WITH long AS (
  SELECT 'side' AS column_name, side AS value FROM accidents
  UNION ALL SELECT 'sunrise_sunset', sunrise_sunset FROM accidents
  UNION ALL SELECT 'civil_twilight', civil_twilight FROM accidents
  UNION ALL SELECT 'nautical_twilight', nautical_twilight FROM accidents
  UNION ALL SELECT 'astronomical_twilight', astronomical_twilight FROM accidents
  UNION ALL SELECT 'wind_direction', wind_direction FROM accidents
  UNION ALL SELECT 'weather_condition', weather_condition FROM accidents
)
SELECT column_name, value, count(*) AS n,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS INTEGER) AS rank
FROM long WHERE value IS NOT NULL GROUP BY column_name, value
"""

WEATHER_CONDITION_DISTINCT_SQL = """
SELECT weather_condition, count(*) AS n FROM accidents WHERE weather_condition IS NOT NULL GROUP BY weather_condition
"""

WEATHER_TOKEN_VOCABULARY_SQL = r"""
WITH p AS (SELECT DISTINCT weather_condition AS phrase FROM accidents WHERE weather_condition IS NOT NULL)
SELECT DISTINCT unnest(string_split_regex(phrase,
  '!|\s/\s|\sand\s|\swith\s|Partly\s|Mostly\s|Blowing\s|Freezing\s')) AS token FROM p
"""

SEVERITY_BY_HOUR_WEEKDAY_SQL = f"""
WITH t AS (SELECT severity, {_ts('start_time')} AS ts FROM accidents)
SELECT CAST(isodow(ts) - 1 AS INTEGER) AS "Weekday", CAST(hour(ts) AS INTEGER) AS "Hour", count(*) AS n,
  avg(severity) AS mean_severity, avg(CASE WHEN severity = 4 THEN 1.0 ELSE 0.0 END) AS severe_share
FROM t WHERE ts IS NOT NULL AND severity IS NOT NULL GROUP BY 1, 2
"""

SEVERITY_BY_STATE_YEAR_SQL = f"""
WITH t AS (SELECT state, severity, CAST(year({_ts('start_time')}) AS INTEGER) AS "Year" FROM accidents)
SELECT state, "Year", count(*) AS n, avg(severity) AS mean_severity,
  avg(CASE WHEN severity = 4 THEN 1.0 ELSE 0.0 END) AS severe_share
FROM t WHERE state IS NOT NULL AND "Year" IS NOT NULL AND severity IS NOT NULL GROUP BY state, "Year"
"""

TOP_AIRPORTS_BY_ACCIDENTS_SQL = """
WITH a AS (
  SELECT airport_code, count(*) AS n,
    count(*) FILTER (WHERE severity = 4) / count(severity) AS severe_share,
    avg(CASE WHEN precipitation_in IS NULL OR isnan(precipitation_in) THEN 1.0 ELSE 0.0 END) AS missing_precipitation
  FROM accidents WHERE airport_code IS NOT NULL GROUP BY airport_code
),
r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY n DESC, airport_code) AS INTEGER) AS rank,
    n / (SELECT count(*) FROM accidents) AS share
  FROM a
)
SELECT rank, airport_code, n, share, severe_share, missing_precipitation FROM r WHERE rank <= 20
"""

NIGHT_VS_DAY_SEVERITY_SQL = """
WITH long AS (
  SELECT 'sunrise_sunset' AS definition, sunrise_sunset AS v, severity FROM accidents
  UNION ALL SELECT 'civil_twilight', civil_twilight, severity FROM accidents
  UNION ALL SELECT 'nautical_twilight', nautical_twilight, severity FROM accidents
  UNION ALL SELECT 'astronomical_twilight', astronomical_twilight, severity FROM accidents
)
SELECT definition, CASE WHEN contains(lower(v), 'night') THEN 1 ELSE 0 END AS night, count(*) AS n,
  avg(severity) AS mean_severity, avg(CASE WHEN severity = 4 THEN 1.0 ELSE 0.0 END) AS severe_share
FROM long WHERE severity IS NOT NULL GROUP BY 1, 2
"""

ROAD_FEATURE_SEVERITY_LIFT_SQL = (
    "WITH s AS (SELECT * FROM accidents WHERE severity IS NOT NULL),\nf AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c}) AS n_with, count(*) FILTER (WHERE NOT {c}) AS n_without, "
        f"CAST(count(*) FILTER (WHERE {c} AND severity >= 3) AS DOUBLE) / nullif(count(*) FILTER (WHERE {c}), 0) AS severe_with, "
        f"CAST(count(*) FILTER (WHERE NOT {c} AND severity >= 3) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT {c}), 0) AS severe_without "
        "FROM s"
        for c in [*ROAD_FLAGS, "turning_loop"]
    )
    + "\n)\nSELECT feature, n_with, n_without, severe_with, severe_without, "
    "CASE WHEN severe_without <> 0 THEN severe_with / severe_without END AS lift FROM f"
)

ACCIDENT_DURATION_BY_SEVERITY_SQL = f"""
WITH t AS (
  SELECT severity, epoch_us({_ts('end_time')}) - epoch_us({_ts('start_time')}) AS us FROM accidents
),
m AS (SELECT severity, us / 60000000.0 AS minutes FROM t WHERE us IS NOT NULL AND severity IS NOT NULL)
SELECT severity, count(*) AS n, avg(minutes) AS mean_minutes, quantile_disc(minutes, 0.5) AS median_minutes,
  max(minutes) AS max_minutes
FROM m GROUP BY severity
"""

ACCIDENTS_OF_YEAR_SQL = f"""
SELECT * FROM accidents WHERE year({_ts('start_time')}) = 2016
"""

ACCIDENT_PREVIEW_SQL = f"""
WITH t AS (SELECT id, {_ts('start_time')} AS ts, severity, state, weather_condition FROM accidents)
SELECT CAST(row_number() OVER (ORDER BY ts NULLS LAST, id) AS INTEGER) AS row, id, ts, severity, state, weather_condition
FROM t ORDER BY ts NULLS LAST, id LIMIT 5
"""

ACCIDENT_REPEAT_REPORT_SQL = """
WITH v AS (SELECT id, count(*) AS c FROM (SELECT * FROM accidents) GROUP BY ALL)
SELECT id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS variants FROM v GROUP BY id HAVING sum(c) > 1
"""

SEVERITY_BY_WEATHER_FLAG_SQL = f"""
WITH f AS (SELECT severity, {_WEATHER_FLAGS} FROM accidents WHERE severity IS NOT NULL),
long AS (
  SELECT 'Clear' AS flag, severity FROM f WHERE "Clear" = 1.0
  UNION ALL SELECT 'Cloudy', severity FROM f WHERE "Cloudy" = 1.0
  UNION ALL SELECT 'Raining', severity FROM f WHERE "Raining" = 1.0
  UNION ALL SELECT 'Heavy_Rain', severity FROM f WHERE "Heavy_Rain" = 1.0
  UNION ALL SELECT 'Snowing', severity FROM f WHERE "Snowing" = 1.0
  UNION ALL SELECT 'Heavy_Snow', severity FROM f WHERE "Heavy_Snow" = 1.0
  UNION ALL SELECT 'Fog', severity FROM f WHERE "Fog" = 1.0
),
c AS (SELECT flag, severity, count(*) AS n FROM long GROUP BY flag, severity)
SELECT flag, severity, CAST(sum(n) OVER (PARTITION BY flag) AS BIGINT) AS flagged, n,
  n / sum(n) OVER (PARTITION BY flag) AS share
FROM c
"""

# ---------------------------------------------------------------- whole-table profiles and clean tables


ACCIDENT_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {n} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({n}))" if t == "double" else "CAST(0 AS BIGINT)")
    + " AS nans FROM accidents"
    for n, t in ACCIDENT_COLUMNS
)


def _clean(name: str, kind: str) -> str:
    if name in ("start_time", "end_time", "weather_timestamp"):
        return f"{_ts(name)} AS {name}"
    if kind == "double":
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    if kind == "string":
        return f"nullif(regexp_replace({name}, '^\\s+|\\s+$', '', 'g'), '') AS {name}"
    return name


_VALID = (
    f"{_ts('start_time')} IS NOT NULL AND {_ts('end_time')} IS NOT NULL AND severity BETWEEN 1 AND 4"
)

ACCIDENT_INGEST_SQL = f"""
WITH c AS (
  SELECT {", ".join(_clean(n, t) for n, t in ACCIDENT_COLUMNS)}
  FROM accidents WHERE {_VALID}
)
SELECT DISTINCT ON (id) * FROM c
"""

ACCIDENT_STREAM_HOURLY_COUNTS_SQL = f"""
WITH t AS (SELECT id, state, date_trunc('hour', {_ts('start_time')}) AS window_start FROM accidents)
SELECT state, window_start, count(DISTINCT id) AS n FROM t
WHERE state IS NOT NULL AND window_start IS NOT NULL GROUP BY state, window_start
"""

_WIND = """
CASE WHEN wind_direction IN ('NNE', 'NNW') THEN 'North'
     WHEN wind_direction IN ('ENE', 'ESE') THEN 'East'
     WHEN wind_direction IN ('SSE', 'SSW') THEN 'South'
     WHEN wind_direction IN ('WNW', 'WSW') THEN 'West'
     WHEN wind_direction = 'VAR' THEN 'Variable'
     ELSE wind_direction END
"""

_WIND_FLAGS = ",\n  ".join(
    f"CASE WHEN contains(lower(wind), '{f.lower()}') THEN 1.0 ELSE 0.0 END AS \"{f}\""
    for f in ["North", "East", "South", "West", "Variable", "Calm"]
)

_NIGHT = ",\n  ".join(
    f"CASE WHEN contains(lower({c}), 'night') THEN 1 ELSE 0 END AS {c}" for c in TWILIGHT_COLUMNS
)

ACCIDENT_STREAM_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (id) * FROM accidents),
t AS (SELECT *, {_ts('start_time')} AS ts, {_WIND} AS wind FROM d)
SELECT id, {_CALENDAR},
  {_WIND_FLAGS},
  {_WEATHER_FLAGS},
  {_NIGHT},
  TRY_CAST(regexp_extract(zipcode, '^[0-9]+') AS INTEGER) AS zip_code,
  CASE WHEN severity IN (1, 2) THEN 'Moderate' WHEN severity = 3 THEN 'Major' WHEN severity = 4 THEN 'Severe'
       ELSE CAST(severity AS VARCHAR) END AS severity_class
FROM t
"""

_PREP_DOUBLES = ["distance_mi", *WEATHER_MEASURES, *KEPT_ROAD_FLAGS, "North", "East", "South", "West",
                 "Variable", "Calm", "Clear", "Cloudy", "Raining", "Heavy_Rain", "Snowing", "Heavy_Snow", "Fog"]
_PREP_OTHERS = ["zipcode", *TWILIGHT_COLUMNS, "side", "Year", "Month", "Weekday", "Day", "Hour", "severity"]

ACCIDENT_SEVERITY_PREP_SQL = f"""
WITH base AS (SELECT *, {_ts('start_time')} AS ts, {_WIND} AS wind FROM accidents),
t AS (
  SELECT * REPLACE ({", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in WEATHER_MEASURES)}),
    CAST(month(ts) AS INTEGER) AS "Month"
  FROM base
),
g AS (
  SELECT airport_code, "Month", {_MEANS}
  FROM t WHERE airport_code IS NOT NULL AND "Month" IS NOT NULL GROUP BY airport_code, "Month"
),
f AS (
  SELECT distance_mi, zipcode, {_FILLED},
    {", ".join(f"CAST(t.{c} AS DOUBLE) AS {c}" for c in KEPT_ROAD_FLAGS)},
    {", ".join(f"t.{c}" for c in TWILIGHT_COLUMNS)}, side,
    CAST(year(ts) AS INTEGER) AS "Year", t."Month",
    CAST(isodow(ts) - 1 AS INTEGER) AS "Weekday",
    CAST({_OFFSETS}[month(ts)] + day(ts) AS INTEGER) AS "Day",
    CAST(hour(ts) AS INTEGER) AS "Hour",
    {_WIND_FLAGS},
    {_WEATHER_FLAGS},
    severity
  FROM t LEFT JOIN g ON t.airport_code = g.airport_code AND t."Month" = g."Month"
),
k AS (
  SELECT * FROM f
  WHERE {" AND ".join(f'"{c}" IS NOT NULL AND NOT isnan("{c}")' for c in _PREP_DOUBLES)}
    AND {" AND ".join(f'"{c}" IS NOT NULL' for c in _PREP_OTHERS)}
),
z AS (
  SELECT * REPLACE (TRY_CAST(regexp_extract(zipcode, '^[0-9]+') AS INTEGER) AS zipcode) FROM k
  WHERE TRY_CAST(regexp_extract(zipcode, '^[0-9]+') AS INTEGER) IS NOT NULL
),
sc AS (SELECT side, CAST(row_number() OVER (ORDER BY count(*) DESC, side) - 1 AS INTEGER) AS code FROM z GROUP BY side)
SELECT distance_mi, zipcode, {", ".join(WEATHER_MEASURES)}, {", ".join(KEPT_ROAD_FLAGS)},
  {", ".join(f"CASE WHEN contains(lower({c}), 'night') THEN 1 ELSE 0 END AS {c}" for c in TWILIGHT_COLUMNS)},
  sc.code AS side, "Year", "Month", "Weekday", "Day", "Hour",
  "North", "East", "South", "West", "Variable", "Calm",
  "Clear", "Cloudy", "Raining", "Heavy_Rain", "Snowing", "Heavy_Snow", "Fog",
  CASE WHEN severity IN (1, 2) THEN 'Moderate' WHEN severity = 3 THEN 'Major' WHEN severity = 4 THEN 'Severe'
       ELSE CAST(severity AS VARCHAR) END AS severity
FROM z JOIN sc ON z.side = sc.side
"""

ACCIDENT_WEEKLY_SEVERITY_TREND_SQL = f"""
WITH t AS (SELECT state, severity, {_ts('start_time')} AS ts FROM accidents)
SELECT state, CAST(isoyear(ts) AS INTEGER) AS week_year, CAST(weekofyear(ts) AS INTEGER) AS week, count(*) AS n,
  avg(severity) AS mean_severity, avg(CASE WHEN severity = 4 THEN 1.0 ELSE 0.0 END) AS severe_share
FROM t WHERE state IS NOT NULL AND ts IS NOT NULL AND severity IS NOT NULL GROUP BY 1, 2, 3
"""

ACCIDENT_REJECTS_SQL = f"""
WITH r AS (
  SELECT *,
    CASE WHEN {_ts('start_time')} IS NULL THEN 'bad_start_time'
         WHEN {_ts('end_time')} IS NULL THEN 'bad_end_time'
         WHEN severity IS NULL OR NOT (severity BETWEEN 1 AND 4) THEN 'bad_severity' END AS reason
  FROM accidents
)
SELECT id, reason, {", ".join(n for n, _ in ACCIDENT_COLUMNS if n != "id")} FROM r WHERE reason IS NOT NULL
"""

PREPARED_CSV_ROUNDTRIP_SQL = f"""
WITH prep AS ({ACCIDENT_SEVERITY_PREP_SQL})
SELECT [{", ".join(f'CAST("{c}" AS DOUBLE)' for c in [
    "distance_mi", "zipcode", *WEATHER_MEASURES, *KEPT_ROAD_FLAGS, *TWILIGHT_COLUMNS, "side",
    "Year", "Month", "Weekday", "Day", "Hour", "North", "East", "South", "West", "Variable", "Calm",
    "Clear", "Cloudy", "Raining", "Heavy_Rain", "Snowing", "Heavy_Snow", "Fog",
])}] AS features, severity AS cls
FROM prep
"""
