"""Reference SQL (DuckDB dialect) stating what the connection-line queries return.

Each constant is a complete query over a view ``connection_lines``.
"""

from __future__ import annotations

_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

_PARTS = f"""
parts AS (
  SELECT line_no, source_file, line, string_split(line, ',') AS f FROM connection_lines
),
checked AS (
  SELECT *, len(f) AS width,
    list_position(list_transform(f[1:41], lambda x: regexp_full_match(x, '{_NUMBER}')), false) AS first_bad
  FROM parts
),
valid AS (
  SELECT line_no, line, CAST(f[1:41] AS DOUBLE[]) AS features, f[42] AS cls,
    CASE WHEN f[42] = 'normal' THEN 0.0 ELSE 1.0 END AS label
  FROM checked
  WHERE line <> '' AND width = 42 AND (first_bad IS NULL OR first_bad = 0) AND f[42] <> ''
)
"""

CONNECTION_LINES_PARSE_SQL = f"""
WITH {_PARTS}
SELECT line_no, features, cls, label FROM valid
"""

CONNECTION_LINE_ERRORS_SQL = f"""
WITH {_PARTS}
SELECT line_no, source_file,
  CASE WHEN line = '' THEN 'empty_line'
       WHEN width <> 42 THEN 'wrong_width'
       WHEN first_bad > 0 THEN 'bad_number'
       ELSE 'empty_class' END AS reason,
  CAST(width AS INTEGER) AS fields,
  CAST(CASE WHEN line <> '' AND width = 42 AND first_bad > 0 THEN first_bad END AS INTEGER) AS bad_field
FROM checked
WHERE NOT (line <> '' AND width = 42 AND (first_bad IS NULL OR first_bad = 0) AND f[42] <> '')
"""

CONNECTION_LABEL_INDEX_SQL = f"""
WITH {_PARTS},
c AS (SELECT label, count(*) AS n FROM valid GROUP BY label)
SELECT label, CASE WHEN label = 0.0 THEN '0.0' ELSE '1.0' END AS label_text, n,
  CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index
FROM c
"""

KEYED_HOLDOUT_SPLIT_SQL = f"""
WITH {_PARTS}
SELECT line_no,
  CASE WHEN ('0x' || substr(md5('42:' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.7
       THEN 'train' ELSE 'test' END AS split
FROM valid
"""

CONNECTION_CLASS_COUNTS_SQL = f"""
WITH {_PARTS},
c AS (SELECT cls, any_value(label) AS label, count(*) AS n FROM valid GROUP BY cls)
SELECT cls, label, n, n / sum(n) OVER () AS share FROM c
"""

CONNECTION_FEATURE_SUMMARY_SQL = f"""
WITH {_PARTS},
long AS (
  SELECT label, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS slot, unnest(features) AS v FROM valid
)
SELECT label, slot, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min, max(v) AS max
FROM long GROUP BY label, slot
"""

CONNECTION_REPEAT_RECORDS_SQL = f"""
WITH {_PARTS}
SELECT line, count(*) AS copies, min(line_no) AS first_line_no FROM valid GROUP BY line HAVING count(*) > 1
"""

CONNECTION_LABEL_CONFLICTS_SQL = f"""
WITH {_PARTS}
SELECT features, count(*) FILTER (WHERE label = 0.0) AS n_normal, count(*) FILTER (WHERE label = 1.0) AS n_other
FROM valid GROUP BY features
HAVING count(*) FILTER (WHERE label = 0.0) > 0 AND count(*) FILTER (WHERE label = 1.0) > 0
"""

CONNECTION_CATEGORICAL_SLOTS_SQL = f"""
WITH {_PARTS},
pairs AS (
  SELECT DISTINCT CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS slot, unnest(features) AS v FROM valid
),
c AS (
  SELECT slot, count(*) AS distinct_values,
    list(v ORDER BY CASE WHEN v = 0.0 THEN 0 ELSE 1 END, v) AS vals
  FROM pairs GROUP BY slot
)
SELECT slot, distinct_values, distinct_values <= 15 AS categorical,
  CASE WHEN distinct_values <= 15 THEN vals END AS "values"
FROM c
"""

CONNECTION_FEATURE_SCALING_SQL = f"""
WITH {_PARTS},
long AS (
  SELECT line_no, CAST(generate_subscripts(features, 1) AS INTEGER) AS slot, unnest(features) AS v FROM valid
),
s AS (SELECT slot, stddev_samp(v) AS sd FROM long GROUP BY slot)
SELECT line_no, list(CASE WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE v / s.sd END ORDER BY long.slot) AS scaled
FROM long JOIN s ON long.slot = s.slot GROUP BY line_no
"""

CONNECTION_STREAM_CLASS_COUNTS_SQL = f"""
WITH {_PARTS}
SELECT cls, true AS valid, count(*) AS n FROM valid GROUP BY cls
UNION ALL
SELECT NULL, false, count(*) FROM checked
WHERE NOT (line <> '' AND width = 42 AND (first_bad IS NULL OR first_bad = 0) AND f[42] <> '')
HAVING count(*) > 0
"""

CONNECTION_LINE_COUNTS_SQL = f"""
WITH {_PARTS}
SELECT count(*) FILTER (WHERE line <> '' AND width = 42 AND (first_bad IS NULL OR first_bad = 0) AND f[42] <> '')
         AS valid_lines,
       count(*) FILTER (WHERE NOT (line <> '' AND width = 42 AND (first_bad IS NULL OR first_bad = 0) AND f[42] <> ''))
         AS invalid_lines
FROM checked
"""
