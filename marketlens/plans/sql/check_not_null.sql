-- Not-null check of the name of every market record.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'markets' GROUP BY batch_id),
a AS (SELECT *, from_json(payload::JSON, '["json"]') AS arr FROM p WHERE json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'),
recs AS (SELECT batch_id, fetch_datetime, vs_currency, unnest(arr) AS r, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS seq FROM a),
rk AS (SELECT *, CAST(batch_id AS VARCHAR) || ':' || CAST(seq AS VARCHAR) AS record_key FROM recs)
SELECT record_key, NOT (json_type(r, '$.name') IS NULL OR json_type(r, '$.name') = 'NULL' OR (json_type(r, '$.name') = 'VARCHAR' AND json_extract_string(r, '$.name') = '')), CASE WHEN NOT (json_type(r, '$.name') IS NULL OR json_type(r, '$.name') = 'NULL' OR (json_type(r, '$.name') = 'VARCHAR' AND json_extract_string(r, '$.name') = '')) THEN 'info' ELSE 'error' END FROM rk
