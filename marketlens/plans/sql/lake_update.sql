-- Winning values over stored and landed rows against those over stored rows alone.
WITH points AS (WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'market_chart' GROUP BY batch_id),
j AS (SELECT *, payload::JSON AS v FROM p WHERE json_valid(payload)),
ok AS (SELECT * FROM j WHERE json_type(v, '$.prices') = 'ARRAY' AND json_type(v, '$.market_caps') = 'ARRAY'
       AND json_type(v, '$.total_volumes') = 'ARRAY' AND json_array_length(v, '$.prices') = json_array_length(v, '$.market_caps')
       AND json_array_length(v, '$.prices') = json_array_length(v, '$.total_volumes')),
pts AS (SELECT batch_id, fetch_datetime, identifier, vs_currency, v, unnest(from_json(json_extract(v, '$.prices'), '["json"]')) AS pt,
               generate_subscripts(from_json(json_extract(v, '$.prices'), '["json"]'), 1) - 1 AS i FROM ok),
z AS (SELECT *, json_extract(v, '$.market_caps[' || i || ']') AS mc, json_extract(v, '$.total_volumes[' || i || ']') AS tv FROM pts)
SELECT fetch_datetime, batch_id, CAST(i AS INTEGER) AS seq, identifier AS coin_id, vs_currency,
       CASE WHEN json_type(pt, '$[0]') IN ('BIGINT', 'UBIGINT') THEN epoch_ms(CAST(json_extract_string(pt, '$[0]') AS BIGINT)) END AS timestamp,
       CASE WHEN json_type(pt, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(pt, '$[1]') AS DOUBLE) END AS price, CASE WHEN json_type(mc, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(mc, '$[1]') AS DOUBLE) END AS market_cap, CASE WHEN json_type(tv, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(tv, '$[1]') AS DOUBLE) END AS total_volume
FROM z),
elements AS (WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'series_observations' GROUP BY batch_id),
a AS (SELECT *, from_json(json_extract(payload::JSON, '$.observations'), '["json"]') AS arr FROM p
      WHERE json_valid(payload) AND json_type(payload::JSON, '$.error_code') IS NULL AND json_type(payload::JSON, '$.observations') = 'ARRAY'),
els AS (SELECT batch_id, fetch_datetime, identifier AS series_id, unnest(arr) AS o, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS seq FROM a),
ek AS (SELECT *, CAST(batch_id AS VARCHAR) || ':' || CAST(seq AS VARCHAR) AS record_key FROM els)
SELECT fetch_datetime, batch_id, seq, series_id, CASE WHEN regexp_full_match(CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END, '%Y-%m-%d') AS DATE) END AS date, CASE WHEN regexp_full_match(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.value') END) AS DOUBLE) END AS value FROM ek),
prices_stored AS (SELECT coin_id, vs_currency, timestamp, price AS v, fetch_datetime, batch_id, seq FROM price_history),
prices_before AS (SELECT * FROM prices_stored QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC, v DESC NULLS LAST) = 1),
prices_now AS (SELECT * FROM (FROM prices_stored UNION ALL SELECT coin_id, vs_currency, timestamp, price, fetch_datetime, batch_id, seq FROM points WHERE timestamp IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC, v DESC NULLS LAST) = 1),
observations_stored AS (SELECT series_id, date, value AS v, fetch_datetime, batch_id, seq FROM macro_observations),
observations_before AS (SELECT * FROM observations_stored QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC, v DESC NULLS LAST) = 1),
observations_now AS (SELECT * FROM (FROM observations_stored UNION ALL SELECT series_id, date, value, fetch_datetime, batch_id, seq FROM elements WHERE date IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC, v DESC NULLS LAST) = 1)
SELECT 'prices' AS dataset, n.coin_id AS identifier, n.vs_currency AS vs_currency, n.timestamp::TIMESTAMPTZ AS observed_at, CASE WHEN b.batch_id IS NULL THEN 'added' ELSE 'changed' END AS change, b.v AS old_value, n.v AS new_value
FROM prices_now n LEFT JOIN prices_before b ON b.coin_id = n.coin_id AND b.vs_currency = n.vs_currency AND b.timestamp = n.timestamp WHERE b.batch_id IS NULL OR b.v IS DISTINCT FROM n.v
UNION ALL
SELECT 'observations' AS dataset, n.series_id AS identifier, NULL::VARCHAR AS vs_currency, timezone('UTC', n.date::TIMESTAMP) AS observed_at, CASE WHEN b.batch_id IS NULL THEN 'added' ELSE 'changed' END AS change, b.v AS old_value, n.v AS new_value
FROM observations_now n LEFT JOIN observations_before b ON b.series_id = n.series_id AND b.date = n.date WHERE b.batch_id IS NULL OR b.v IS DISTINCT FROM n.v
