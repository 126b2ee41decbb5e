-- Price points of the last 30 days from aligned charts, latest arrival per instant.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(identifier) AS identifier,
                  any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
           FROM landed_payloads WHERE kind = 'market_chart' GROUP BY batch_id),
j AS (SELECT *, payload::JSON AS v FROM p WHERE json_valid(payload)),
ok AS (SELECT * FROM j WHERE json_type(v, '$.prices') = 'ARRAY' AND json_type(v, '$.market_caps') = 'ARRAY'
       AND json_type(v, '$.total_volumes') = 'ARRAY' AND json_array_length(v, '$.prices') = json_array_length(v, '$.market_caps')
       AND json_array_length(v, '$.prices') = json_array_length(v, '$.total_volumes')),
as_of_clock AS (SELECT max(fetch_datetime) AS t FROM ok),
pts AS (SELECT batch_id, fetch_datetime, identifier, vs_currency, v, unnest(from_json(json_extract(v, '$.prices'), '["json"]')) AS pt,
               generate_subscripts(from_json(json_extract(v, '$.prices'), '["json"]'), 1) - 1 AS i FROM ok),
z AS (
  SELECT identifier AS coin_id, vs_currency, batch_id, fetch_datetime, i,
         epoch_ms(CAST(json_extract_string(pt, '$[0]') AS BIGINT))::TIMESTAMPTZ AS timestamp,
         CASE WHEN json_type(pt, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(pt, '$[1]') AS DOUBLE) END AS price,
         CASE WHEN json_type(v, '$.market_caps[' || i || '][1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(v, '$.market_caps[' || i || '][1]') AS DOUBLE) END AS market_cap,
         CASE WHEN json_type(v, '$.total_volumes[' || i || '][1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(v, '$.total_volumes[' || i || '][1]') AS DOUBLE) END AS total_volume
  FROM pts WHERE json_type(pt, '$[0]') IN ('BIGINT', 'UBIGINT')
)
SELECT coin_id, vs_currency, timestamp, price, market_cap, total_volume FROM z, as_of_clock
WHERE timestamp <= as_of_clock.t AND timestamp >= as_of_clock.t - INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp ORDER BY fetch_datetime DESC, batch_id DESC, i DESC) = 1
