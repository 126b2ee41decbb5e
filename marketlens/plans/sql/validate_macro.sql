-- The macro observation suite.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'series_observations' GROUP BY batch_id),
a AS (SELECT *, from_json(json_extract(payload::JSON, '$.observations'), '["json"]') AS arr FROM p
      WHERE json_valid(payload) AND json_type(payload::JSON, '$.error_code') IS NULL AND json_type(payload::JSON, '$.observations') = 'ARRAY'),
els AS (SELECT batch_id, fetch_datetime, identifier AS series_id, unnest(arr) AS o, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS seq FROM a),
ek AS (SELECT *, CAST(batch_id AS VARCHAR) || ':' || CAST(seq AS VARCHAR) AS record_key FROM els),
ek2 AS (SELECT ek.*, r.indicator_type FROM ek LEFT JOIN series_registry r USING (series_id))
SELECT record_key, 'required_fields' AS rule, NULL::VARCHAR AS field_name, len(list_sort(list_filter(['date', 'value'], lambda k: NOT list_contains(CASE WHEN json_type(o) = 'OBJECT' THEN json_keys(o) ELSE [] END, k)))) = 0 AS is_valid, CASE WHEN len(list_sort(list_filter(['date', 'value'], lambda k: NOT list_contains(CASE WHEN json_type(o) = 'OBJECT' THEN json_keys(o) ELSE [] END, k)))) = 0 THEN 'info' ELSE 'error' END AS severity FROM ek2
UNION ALL
SELECT record_key, 'date_format', 'date', CASE WHEN regexp_full_match(CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END, '%Y-%m-%d') AS DATE) END IS NOT NULL, CASE WHEN CASE WHEN regexp_full_match(CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'info' ELSE 'error' END FROM ek2 WHERE json_type(o, '$.date') IS NOT NULL
UNION ALL
SELECT record_key, 'numeric_range', 'value', coalesce((CASE WHEN regexp_full_match(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END) AS DOUBLE) END) BETWEEN -20 AND 50, false), CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END) AS DOUBLE) END) BETWEEN -20 AND 50, false) THEN 'info' WHEN json_type(o, '$.value') = 'NULL' OR (CASE WHEN regexp_full_match(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END) AS DOUBLE) END) IS NOT NULL THEN 'warning' ELSE 'error' END FROM ek2 WHERE json_type(o, '$.value') IS NOT NULL AND indicator_type = 'inflation'
UNION ALL
SELECT record_key, 'numeric_range', 'value', coalesce((CASE WHEN regexp_full_match(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END) AS DOUBLE) END) BETWEEN -5 AND 25, false), CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END) AS DOUBLE) END) BETWEEN -5 AND 25, false) THEN 'info' WHEN json_type(o, '$.value') = 'NULL' OR (CASE WHEN regexp_full_match(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END) AS DOUBLE) END) IS NOT NULL THEN 'error' ELSE 'error' END FROM ek2 WHERE json_type(o, '$.value') IS NOT NULL AND indicator_type = 'interest_rate'
UNION ALL
SELECT record_key, 'numeric_range', 'value', coalesce((CASE WHEN regexp_full_match(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END) AS DOUBLE) END) BETWEEN 0 AND 30, false), CASE WHEN coalesce((CASE WHEN regexp_full_match(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END) AS DOUBLE) END) BETWEEN 0 AND 30, false) THEN 'info' WHEN json_type(o, '$.value') = 'NULL' OR (CASE WHEN regexp_full_match(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END) AS DOUBLE) END) IS NOT NULL THEN 'error' ELSE 'error' END FROM ek2 WHERE json_type(o, '$.value') IS NOT NULL AND indicator_type = 'unemployment'
UNION ALL
SELECT record_key, 'not_null', 'value', NOT (json_type(o, '$.value') IS NULL OR json_type(o, '$.value') = 'NULL' OR (json_type(o, '$.value') = 'VARCHAR' AND json_extract_string(o, '$.value') = '')), CASE WHEN NOT (json_type(o, '$.value') IS NULL OR json_type(o, '$.value') = 'NULL' OR (json_type(o, '$.value') = 'VARCHAR' AND json_extract_string(o, '$.value') = '')) THEN 'info' ELSE 'error' END FROM ek2 WHERE json_type(o, '$.value') IS NOT NULL AND (indicator_type IS NULL OR indicator_type NOT IN ('inflation', 'interest_rate', 'unemployment'))
