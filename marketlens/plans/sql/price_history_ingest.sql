-- Chart arrays zipped by position into price rows.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'market_chart' GROUP BY batch_id),
j AS (SELECT *, payload::JSON AS v FROM p WHERE json_valid(payload)),
ok AS (SELECT * FROM j WHERE json_type(v, '$.prices') = 'ARRAY' AND json_type(v, '$.market_caps') = 'ARRAY'
       AND json_type(v, '$.total_volumes') = 'ARRAY' AND json_array_length(v, '$.prices') = json_array_length(v, '$.market_caps')
       AND json_array_length(v, '$.prices') = json_array_length(v, '$.total_volumes')),
pts AS (SELECT batch_id, identifier, vs_currency, v, unnest(from_json(json_extract(v, '$.prices'), '["json"]')) AS pt,
               generate_subscripts(from_json(json_extract(v, '$.prices'), '["json"]'), 1) - 1 AS i FROM ok),
z AS (SELECT *, json_extract(v, '$.market_caps[' || i || ']') AS mc, json_extract(v, '$.total_volumes[' || i || ']') AS tv FROM pts)
SELECT batch_id, CAST(i AS INTEGER) AS seq, identifier AS coin_id, vs_currency,
       CASE WHEN json_type(pt, '$[0]') IN ('BIGINT', 'UBIGINT') THEN epoch_ms(CAST(json_extract_string(pt, '$[0]') AS BIGINT)) END AS timestamp,
       CASE WHEN json_type(pt, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(pt, '$[1]') AS DOUBLE) END AS price, CASE WHEN json_type(mc, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(mc, '$[1]') AS DOUBLE) END AS market_cap, CASE WHEN json_type(tv, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(tv, '$[1]') AS DOUBLE) END AS total_volume
FROM z
