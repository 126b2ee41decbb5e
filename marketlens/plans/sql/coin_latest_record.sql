-- Latest record per currency and coin over stored rows and landed elements, all of them parsed.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'markets' GROUP BY batch_id),
a AS (SELECT *, from_json(payload::JSON, '["json"]') AS arr FROM p WHERE json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'),
recs AS (SELECT batch_id, fetch_datetime, vs_currency, unnest(arr) AS r, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS seq FROM a),
landed AS (SELECT vs_currency, CASE WHEN json_type(r, '$.id') = 'VARCHAR' THEN json_extract_string(r, '$.id') END AS coin_id, fetch_datetime, batch_id, seq, 0 AS stored, CASE WHEN json_type(r, '$.symbol') = 'VARCHAR' THEN json_extract_string(r, '$.symbol') END AS symbol, CASE WHEN json_type(r, '$.name') = 'VARCHAR' THEN json_extract_string(r, '$.name') END AS name,
  CASE WHEN json_type(r, '$.current_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.current_price') AS DOUBLE) END AS current_price_usd,
  CASE WHEN json_type(r, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.market_cap') AS DOUBLE) END AS market_cap_usd,
  CASE WHEN json_type(r, '$.market_cap_rank') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(r, '$.market_cap_rank') AS INTEGER) END AS market_cap_rank,
  CASE WHEN json_type(r, '$.total_volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.total_volume') AS DOUBLE) END AS total_volume_usd,
  CASE WHEN json_type(r, '$.high_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.high_24h') AS DOUBLE) END AS high_24h,
  CASE WHEN json_type(r, '$.low_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.low_24h') AS DOUBLE) END AS low_24h,
  CASE WHEN json_type(r, '$.price_change_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.price_change_24h') AS DOUBLE) END AS price_change_24h,
  CASE WHEN json_type(r, '$.price_change_percentage_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.price_change_percentage_24h') AS DOUBLE) END AS price_change_24h_pct,
  CASE WHEN json_type(r, '$.price_change_percentage_7d_in_currency') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.price_change_percentage_7d_in_currency') AS DOUBLE) END AS price_change_7d_pct,
  CASE WHEN json_type(r, '$.market_cap_change_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.market_cap_change_24h') AS DOUBLE) END AS market_cap_change_24h,
  CASE WHEN json_type(r, '$.market_cap_change_percentage_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.market_cap_change_percentage_24h') AS DOUBLE) END AS market_cap_change_24h_pct,
  CASE WHEN json_type(r, '$.circulating_supply') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.circulating_supply') AS DOUBLE) END AS circulating_supply,
  CASE WHEN json_type(r, '$.total_supply') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.total_supply') AS DOUBLE) END AS total_supply,
  CASE WHEN json_type(r, '$.max_supply') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.max_supply') AS DOUBLE) END AS max_supply,
  CASE WHEN json_type(r, '$.ath') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.ath') AS DOUBLE) END AS ath,
  CASE WHEN json_type(r, '$.ath_change_percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.ath_change_percentage') AS DOUBLE) END AS ath_change_pct,
  CASE WHEN json_type(r, '$.ath_date') = 'VARCHAR' AND regexp_matches(json_extract_string(r, '$.ath_date'), '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(r, '$.ath_date') AS TIMESTAMPTZ) END AS ath_date,
  CASE WHEN json_type(r, '$.atl') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.atl') AS DOUBLE) END AS atl,
  CASE WHEN json_type(r, '$.atl_change_percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.atl_change_percentage') AS DOUBLE) END AS atl_change_pct,
  CASE WHEN json_type(r, '$.atl_date') = 'VARCHAR' AND regexp_matches(json_extract_string(r, '$.atl_date'), '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(r, '$.atl_date') AS TIMESTAMPTZ) END AS atl_date,
  CASE WHEN json_type(r, '$.last_updated') = 'VARCHAR' AND regexp_matches(json_extract_string(r, '$.last_updated'), '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(r, '$.last_updated') AS TIMESTAMPTZ) END AS last_updated FROM recs),
stored AS (SELECT vs_currency, coin_id, fetch_datetime, batch_id, seq, 1 AS stored, * EXCLUDE (vs_currency, coin_id, fetch_datetime, batch_id, seq, timestamp, data_source) FROM market_snapshot)
SELECT * EXCLUDE (seq, stored) FROM (FROM landed UNION ALL BY NAME FROM stored) WHERE coin_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vs_currency, coin_id ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC, stored DESC) = 1
