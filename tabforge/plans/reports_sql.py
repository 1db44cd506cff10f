"""Reference SQL (DuckDB dialect) stating what the run-report queries return.

Each constant is a complete query over a view ``run_reports``.
"""

from __future__ import annotations

from tabforge.sources.run_reports import METRIC_LINES

_DOUBLE = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$"

_NAMES = ", ".join(f"('{n}', '{s}', '{m}')" for n, (s, m) in METRIC_LINES.items())

_LINES = f"""
lines AS (
  SELECT report_id, path, body, pos,
    regexp_replace(raw, '\\r$', '') AS text
  FROM (
    SELECT report_id, path, body, unnest(string_split(body, chr(10))) AS raw,
      generate_subscripts(string_split(body, chr(10)), 1) AS pos
    FROM run_reports
  )
),
entries AS (
  SELECT report_id, pos,
    trim(regexp_extract(text, '^([^=:]*)[=:]', 1)) AS name,
    trim(regexp_extract(text, '^[^=:]*[=:](.*)$', 1)) AS value
  FROM lines WHERE regexp_matches(text, '[=:]')
),
firsts AS (
  SELECT report_id, name, arg_min(value, pos) AS value FROM entries GROUP BY report_id, name
),
reports AS (
  SELECT r.report_id,
    CASE WHEN starts_with(r.path, 'results/dt_') THEN 'decision_tree'
         WHEN starts_with(r.path, 'results/lr_') THEN 'logistic_regression'
         WHEN starts_with(r.path, 'results/rf_') THEN 'random_forest' END AS job,
    CASE WHEN regexp_full_match(s.value, '[+-]?[0-9]+') THEN TRY_CAST(s.value AS BIGINT) END AS seed
  FROM run_reports r LEFT JOIN firsts s ON s.report_id = r.report_id AND s.name = 'Seed used'
),
names(name, split, metric) AS (VALUES {_NAMES}),
parsed AS (
  SELECT r.report_id, r.job, r.seed, n.split, n.metric,
    CASE WHEN regexp_matches(f.value, '{_DOUBLE}') THEN TRY_CAST(f.value AS DOUBLE) END AS value
  FROM firsts f JOIN names n ON f.name = n.name JOIN reports r ON r.report_id = f.report_id
)
"""

RUN_REPORT_PARSE_SQL = f"""
WITH {_LINES}
SELECT report_id, job, seed, split, metric, value FROM parsed WHERE value IS NOT NULL
"""

_COUNTED = f"""
{_LINES},
keep AS (SELECT min(report_id) AS report_id FROM run_reports GROUP BY body),
counted AS (
  SELECT * FROM parsed WHERE value IS NOT NULL AND job IS NOT NULL AND report_id IN (SELECT report_id FROM keep)
)
"""

RUN_REPORT_BASELINE_SUMMARY_SQL = f"""
WITH {_COUNTED}
SELECT job, split, metric, count(value) AS runs, avg(value) AS mean, stddev_samp(value) AS sd,
  min(value) AS min, max(value) AS max,
  arg_min(report_id, (value, report_id)) AS min_report_id,
  arg_max(report_id, (value, -report_id)) AS max_report_id
FROM counted GROUP BY job, split, metric
"""

MODEL_COMPARISON_REPORT_SQL = f"""
WITH {_COUNTED},
j AS (
  SELECT job,
    count(*) FILTER (WHERE split = 'test' AND metric = 'accuracy') AS runs,
    avg(value) FILTER (WHERE split = 'test' AND metric = 'accuracy') AS mean_test_accuracy,
    avg(value) FILTER (WHERE split = 'train' AND metric = 'accuracy') AS mean_train_accuracy,
    avg(value) FILTER (WHERE split = 'all' AND metric = 'elapsed_ms') / 1000.0 AS mean_seconds
  FROM counted GROUP BY job
)
SELECT job, runs, mean_test_accuracy, mean_train_accuracy, mean_train_accuracy - mean_test_accuracy AS gap,
  mean_seconds, CAST(row_number() OVER (ORDER BY mean_test_accuracy DESC NULLS LAST, job) AS INTEGER) AS rank
FROM j
"""

_COEFS = f"""
{_LINES},
coef AS (
  SELECT report_id, regexp_extract(value, '^\\(([0-9]+),\\[([^\\]]*)\\],\\[([^\\]]*)\\]\\)$', ['size', 'idx', 'val']) AS m
  FROM firsts WHERE name = 'Coefficients' AND regexp_matches(value, '^\\(([0-9]+),\\[([^\\]]*)\\],\\[([^\\]]*)\\]\\)$')
),
lists AS (
  SELECT report_id, CAST(m.size AS INTEGER) AS size,
    CASE WHEN m.idx = '' THEN [] ELSE list_transform(string_split(m.idx, ','), lambda x: trim(x)) END AS idx,
    CASE WHEN m.val = '' THEN [] ELSE list_transform(string_split(m.val, ','), lambda x: trim(x)) END AS val
  FROM coef
),
ok AS (
  SELECT * FROM lists
  WHERE len(idx) = len(val)
    AND list_bool_and(list_transform(idx, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))
    AND list_bool_and(list_transform(val, lambda x: regexp_matches(x, '{_DOUBLE}')))
),
rows AS (
  SELECT report_id, size, CAST(unnest(idx) AS INTEGER) AS slot, CAST(unnest(val) AS DOUBLE) AS value FROM ok
)
"""

RUN_REPORT_COEFFICIENTS_SQL = f"""
WITH {_COEFS}
SELECT report_id, size, slot, value FROM rows
"""

COEFFICIENT_SLOT_STABILITY_SQL = f"""
WITH {_COEFS},
keep AS (SELECT min(report_id) AS report_id FROM run_reports GROUP BY body),
kept_reports AS (SELECT * FROM ok WHERE report_id IN (SELECT report_id FROM keep)),
kept_rows AS (SELECT * FROM rows WHERE report_id IN (SELECT report_id FROM keep)),
total AS (SELECT count(*) AS runs FROM kept_reports)
SELECT slot, (SELECT runs FROM total) AS runs, count(DISTINCT report_id) AS kept,
  count(DISTINCT report_id) / (SELECT runs FROM total) AS kept_share,
  avg(value) AS mean_value, bool_and(value < 0) AS all_negative
FROM kept_rows GROUP BY slot
"""

_REQUIRED = {
    None: ["Test Accuracy", "Test Error", "Train Accuracy", "Train Error", "Time taken(ms)"],
    "logistic_regression": ["Intercept", "Area Under ROC"],
    "random_forest": ["Test Recall", "Test Precision", "Recall", "Train Precision"],
}
_RANGE = ["Test Accuracy", "Test Error", "Train Accuracy", "Train Error", "Test Recall", "Test Precision",
          "Recall", "Train Precision", "Area Under ROC"]


def _val(name: str) -> str:
    return f"(SELECT v FROM vals WHERE vals.report_id = r.report_id AND vals.name = '{name}')"


_CHECKS = [
    "SELECT report_id, 'unknown_job' AS problem, CAST(NULL AS VARCHAR) AS detail FROM r WHERE job IS NULL",
    "SELECT report_id, 'no_seed', NULL FROM r WHERE seed IS NULL",
    "SELECT report_id, 'repeated_body', NULL FROM r WHERE report_id NOT IN (SELECT report_id FROM keep)",
]
for _job, _names in _REQUIRED.items():
    for _n in _names:
        _cond = f"{_val(_n)} IS NULL" + ("" if _job is None else f" AND job = '{_job}'")
        _CHECKS.append(f"SELECT report_id, 'missing_metric', '{_n}' FROM r WHERE {_cond}")
_CHECKS.append(
    "SELECT report_id, 'missing_metric', 'Coefficients' FROM r "
    "WHERE job = 'logistic_regression' AND report_id NOT IN (SELECT report_id FROM ok)"
)
for _split, _a, _e in (("test", "Test Accuracy", "Test Error"), ("train", "Train Accuracy", "Train Error")):
    _CHECKS.append(
        f"SELECT report_id, 'error_mismatch', '{_split}' FROM r WHERE abs({_val(_a)} + {_val(_e)} - 1.0) > 1e-9"
    )
for _n in _RANGE:
    _CHECKS.append(
        f"SELECT report_id, 'out_of_range', '{_n}' FROM r "
        f"WHERE {_val(_n)} < 0.0 OR {_val(_n)} > 1.0 OR isnan({_val(_n)})"
    )

RUN_REPORT_VALIDATION_SQL = f"""
WITH {_COEFS},
keep AS (SELECT min(report_id) AS report_id FROM run_reports GROUP BY body),
vals AS (
  SELECT report_id, name, CASE WHEN regexp_matches(value, '{_DOUBLE}') THEN TRY_CAST(value AS DOUBLE) END AS v
  FROM firsts
),
r AS (SELECT * FROM reports)
{chr(10).join(("UNION ALL " if i else "") + c for i, c in enumerate(_CHECKS))}
"""
