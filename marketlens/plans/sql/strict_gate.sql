-- Gate over the crypto record suite.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'markets' GROUP BY batch_id),
a AS (SELECT *, from_json(payload::JSON, '["json"]') AS arr FROM p WHERE json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'),
recs AS (SELECT batch_id, fetch_datetime, vs_currency, unnest(arr) AS r, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS seq FROM a),
rk AS (SELECT *, CAST(batch_id AS VARCHAR) || ':' || CAST(seq AS VARCHAR) AS record_key FROM recs),
results AS (
SELECT record_key, 'required_fields' AS rule, NULL::VARCHAR AS field_name, len(list_sort(list_filter(['id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume'], lambda k: NOT list_contains(CASE WHEN json_type(r) = 'OBJECT' THEN json_keys(r) ELSE [] END, k)))) = 0 AS is_valid, CASE WHEN len(list_sort(list_filter(['id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume'], lambda k: NOT list_contains(CASE WHEN json_type(r) = 'OBJECT' THEN json_keys(r) ELSE [] END, k)))) = 0 THEN 'info' ELSE 'error' END AS severity FROM rk
UNION ALL
SELECT record_key, 'numeric_range', 'current_price', coalesce(CASE WHEN json_type(r, '$.current_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.current_price') AS DOUBLE) END BETWEEN 0 AND 1000000.0, false), CASE WHEN coalesce(CASE WHEN json_type(r, '$.current_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.current_price') AS DOUBLE) END BETWEEN 0 AND 1000000.0, false) THEN 'info' WHEN json_type(r, '$.current_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(r, '$.current_price') = 'NULL' THEN 'error' ELSE 'error' END FROM rk WHERE json_type(r, '$.current_price') IS NOT NULL
UNION ALL
SELECT record_key, 'numeric_range', 'market_cap', coalesce(CASE WHEN json_type(r, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.market_cap') AS DOUBLE) END BETWEEN 0 AND 10000000000000.0, false), CASE WHEN coalesce(CASE WHEN json_type(r, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.market_cap') AS DOUBLE) END BETWEEN 0 AND 10000000000000.0, false) THEN 'info' WHEN json_type(r, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(r, '$.market_cap') = 'NULL' THEN 'error' ELSE 'error' END FROM rk WHERE json_type(r, '$.market_cap') IS NOT NULL
UNION ALL
SELECT record_key, 'numeric_range', 'total_volume', coalesce(CASE WHEN json_type(r, '$.total_volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.total_volume') AS DOUBLE) END BETWEEN 0 AND 1000000000000.0, false), CASE WHEN coalesce(CASE WHEN json_type(r, '$.total_volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.total_volume') AS DOUBLE) END BETWEEN 0 AND 1000000000000.0, false) THEN 'info' WHEN json_type(r, '$.total_volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(r, '$.total_volume') = 'NULL' THEN 'error' ELSE 'error' END FROM rk WHERE json_type(r, '$.total_volume') IS NOT NULL
UNION ALL
SELECT record_key, 'numeric_range', 'price_change_percentage_24h', coalesce(CASE WHEN json_type(r, '$.price_change_percentage_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.price_change_percentage_24h') AS DOUBLE) END BETWEEN -100 AND 1000, false), CASE WHEN coalesce(CASE WHEN json_type(r, '$.price_change_percentage_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.price_change_percentage_24h') AS DOUBLE) END BETWEEN -100 AND 1000, false) THEN 'info' WHEN json_type(r, '$.price_change_percentage_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(r, '$.price_change_percentage_24h') = 'NULL' THEN 'error' ELSE 'error' END FROM rk WHERE json_type(r, '$.price_change_percentage_24h') IS NOT NULL
UNION ALL
SELECT record_key, 'numeric_range', 'price_change_percentage_7d', CASE WHEN json_type(r, '$.price_change_percentage_7d') IS NOT NULL THEN coalesce(CASE WHEN json_type(r, '$.price_change_percentage_7d') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.price_change_percentage_7d') AS DOUBLE) END BETWEEN -100 AND 1000, false) ELSE coalesce(CASE WHEN json_type(r, '$.price_change_percentage_7d_in_currency') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.price_change_percentage_7d_in_currency') AS DOUBLE) END BETWEEN -100 AND 1000, false) END, CASE WHEN json_type(r, '$.price_change_percentage_7d') IS NOT NULL THEN CASE WHEN coalesce(CASE WHEN json_type(r, '$.price_change_percentage_7d') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.price_change_percentage_7d') AS DOUBLE) END BETWEEN -100 AND 1000, false) THEN 'info' WHEN json_type(r, '$.price_change_percentage_7d') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(r, '$.price_change_percentage_7d') = 'NULL' THEN 'error' ELSE 'error' END ELSE CASE WHEN coalesce(CASE WHEN json_type(r, '$.price_change_percentage_7d_in_currency') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.price_change_percentage_7d_in_currency') AS DOUBLE) END BETWEEN -100 AND 1000, false) THEN 'info' WHEN json_type(r, '$.price_change_percentage_7d_in_currency') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(r, '$.price_change_percentage_7d_in_currency') = 'NULL' THEN 'error' ELSE 'error' END END FROM rk WHERE json_type(r, '$.price_change_percentage_7d') IS NOT NULL OR json_type(r, '$.price_change_percentage_7d_in_currency') IS NOT NULL
UNION ALL
SELECT record_key, 'timestamp', 'last_updated', coalesce((CASE WHEN json_type(r, '$.last_updated') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN epoch_ms(CAST(CAST(json_extract_string(r, '$.last_updated') AS DOUBLE) AS BIGINT))::TIMESTAMPTZ WHEN json_type(r, '$.last_updated') = 'VARCHAR' AND regexp_matches(json_extract_string(r, '$.last_updated'), '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(r, '$.last_updated') AS TIMESTAMPTZ) END) BETWEEN TIMESTAMPTZ '2009-01-01 00:00:00+00' AND TIMESTAMPTZ '2027-01-01 00:00:00+00', false), CASE WHEN (CASE WHEN json_type(r, '$.last_updated') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN epoch_ms(CAST(CAST(json_extract_string(r, '$.last_updated') AS DOUBLE) AS BIGINT))::TIMESTAMPTZ WHEN json_type(r, '$.last_updated') = 'VARCHAR' AND regexp_matches(json_extract_string(r, '$.last_updated'), '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(r, '$.last_updated') AS TIMESTAMPTZ) END) IS NULL THEN 'error' WHEN coalesce((CASE WHEN json_type(r, '$.last_updated') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN epoch_ms(CAST(CAST(json_extract_string(r, '$.last_updated') AS DOUBLE) AS BIGINT))::TIMESTAMPTZ WHEN json_type(r, '$.last_updated') = 'VARCHAR' AND regexp_matches(json_extract_string(r, '$.last_updated'), '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(r, '$.last_updated') AS TIMESTAMPTZ) END) BETWEEN TIMESTAMPTZ '2009-01-01 00:00:00+00' AND TIMESTAMPTZ '2027-01-01 00:00:00+00', false) THEN 'info' ELSE 'warning' END FROM rk WHERE json_type(r, '$.last_updated') IS NOT NULL
)
SELECT count(*) FILTER (WHERE NOT is_valid AND severity = 'error') AS n_failed_errors,
       count(*) FILTER (WHERE severity = 'critical') AS n_critical,
       count(*) FILTER (WHERE NOT is_valid AND severity = 'error') = 0 AND count(*) FILTER (WHERE severity = 'critical') = 0 AS gate_passed
FROM results
