-- Last-updated time of every market record.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'markets' GROUP BY batch_id),
a AS (SELECT *, from_json(payload::JSON, '["json"]') AS arr FROM p WHERE json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'),
recs AS (SELECT batch_id, fetch_datetime, vs_currency, unnest(arr) AS r, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS seq FROM a),
rk AS (SELECT *, CAST(batch_id AS VARCHAR) || ':' || CAST(seq AS VARCHAR) AS record_key FROM recs)
SELECT record_key, coalesce((CASE WHEN json_type(r, '$.last_updated') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN epoch_ms(CAST(CAST(json_extract_string(r, '$.last_updated') AS DOUBLE) AS BIGINT))::TIMESTAMPTZ WHEN json_type(r, '$.last_updated') = 'VARCHAR' AND regexp_matches(json_extract_string(r, '$.last_updated'), '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(r, '$.last_updated') AS TIMESTAMPTZ) END) BETWEEN TIMESTAMPTZ '2009-01-01 00:00:00+00' AND TIMESTAMPTZ '2027-01-01 00:00:00+00', false), CASE WHEN (CASE WHEN json_type(r, '$.last_updated') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN epoch_ms(CAST(CAST(json_extract_string(r, '$.last_updated') AS DOUBLE) AS BIGINT))::TIMESTAMPTZ WHEN json_type(r, '$.last_updated') = 'VARCHAR' AND regexp_matches(json_extract_string(r, '$.last_updated'), '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(r, '$.last_updated') AS TIMESTAMPTZ) END) IS NULL THEN 'error' WHEN coalesce((CASE WHEN json_type(r, '$.last_updated') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN epoch_ms(CAST(CAST(json_extract_string(r, '$.last_updated') AS DOUBLE) AS BIGINT))::TIMESTAMPTZ WHEN json_type(r, '$.last_updated') = 'VARCHAR' AND regexp_matches(json_extract_string(r, '$.last_updated'), '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(r, '$.last_updated') AS TIMESTAMPTZ) END) BETWEEN TIMESTAMPTZ '2009-01-01 00:00:00+00' AND TIMESTAMPTZ '2027-01-01 00:00:00+00', false) THEN 'info' ELSE 'warning' END FROM rk WHERE json_type(r, '$.last_updated') IS NOT NULL
