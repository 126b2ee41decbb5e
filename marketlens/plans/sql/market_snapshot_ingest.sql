-- Flat snapshot rows from landed market lists.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'markets' GROUP BY batch_id),
a AS (SELECT *, from_json(payload::JSON, '["json"]') AS arr FROM p WHERE json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'),
recs AS (SELECT batch_id, fetch_datetime, vs_currency, unnest(arr) AS r, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS seq FROM a),
rk AS (SELECT *, CAST(batch_id AS VARCHAR) || ':' || CAST(seq AS VARCHAR) AS record_key FROM recs)
SELECT batch_id, seq, fetch_datetime AS timestamp, vs_currency,
       CASE WHEN json_type(r, '$.id') = 'VARCHAR' THEN json_extract_string(r, '$.id') END AS coin_id, CASE WHEN json_type(r, '$.symbol') = 'VARCHAR' THEN json_extract_string(r, '$.symbol') END AS symbol, CASE WHEN json_type(r, '$.name') = 'VARCHAR' THEN json_extract_string(r, '$.name') END AS name,
       CASE WHEN json_type(r, '$.current_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.current_price') AS DOUBLE) END AS current_price_usd, CASE WHEN json_type(r, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.market_cap') AS DOUBLE) END AS market_cap_usd,
       CASE WHEN json_type(r, '$.market_cap_rank') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(r, '$.market_cap_rank') AS INTEGER) END AS market_cap_rank,
       CASE WHEN json_type(r, '$.total_volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.total_volume') AS DOUBLE) END AS total_volume_usd, CASE WHEN json_type(r, '$.price_change_percentage_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.price_change_percentage_24h') AS DOUBLE) END AS price_change_24h_pct,
       CASE WHEN json_type(r, '$.price_change_percentage_7d_in_currency') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.price_change_percentage_7d_in_currency') AS DOUBLE) END AS price_change_7d_pct,
       CASE WHEN json_type(r, '$.last_updated') = 'VARCHAR' AND regexp_matches(json_extract_string(r, '$.last_updated'), '^\d{4}-\d{2}-\d{2}')
            THEN TRY_CAST(json_extract_string(r, '$.last_updated') AS TIMESTAMPTZ) END AS last_updated,
       'coingecko_api' AS data_source
FROM rk
