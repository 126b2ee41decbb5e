-- Date text of every landed observation.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'series_observations' GROUP BY batch_id),
a AS (SELECT *, from_json(json_extract(payload::JSON, '$.observations'), '["json"]') AS arr FROM p
      WHERE json_valid(payload) AND json_type(payload::JSON, '$.error_code') IS NULL AND json_type(payload::JSON, '$.observations') = 'ARRAY'),
els AS (SELECT batch_id, fetch_datetime, identifier AS series_id, unnest(arr) AS o, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS seq FROM a),
ek AS (SELECT *, CAST(batch_id AS VARCHAR) || ':' || CAST(seq AS VARCHAR) AS record_key FROM els)
SELECT record_key, CASE WHEN regexp_full_match(CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END, '%Y-%m-%d') AS DATE) END IS NOT NULL, CASE WHEN CASE WHEN regexp_full_match(CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'info' ELSE 'error' END FROM ek WHERE json_type(o, '$.date') IS NOT NULL
