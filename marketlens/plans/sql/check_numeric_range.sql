-- Range check of current_price in [0, 1e6].
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'markets' GROUP BY batch_id),
a AS (SELECT *, from_json(payload::JSON, '["json"]') AS arr FROM p WHERE json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'),
recs AS (SELECT batch_id, fetch_datetime, vs_currency, unnest(arr) AS r, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS seq FROM a),
rk AS (SELECT *, CAST(batch_id AS VARCHAR) || ':' || CAST(seq AS VARCHAR) AS record_key FROM recs)
SELECT record_key, coalesce(CASE WHEN json_type(r, '$.current_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.current_price') AS DOUBLE) END BETWEEN 0 AND 1000000.0, false), CASE WHEN coalesce(CASE WHEN json_type(r, '$.current_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.current_price') AS DOUBLE) END BETWEEN 0 AND 1000000.0, false) THEN 'info' WHEN json_type(r, '$.current_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(r, '$.current_price') = 'NULL' THEN 'error' ELSE 'error' END FROM rk WHERE json_type(r, '$.current_price') IS NOT NULL
