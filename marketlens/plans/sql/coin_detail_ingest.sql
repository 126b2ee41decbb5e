-- Coin documents as one row per coin and quote currency.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'coin' GROUP BY batch_id),
j AS (SELECT batch_id, payload::JSON AS v FROM p WHERE json_valid(payload) AND json_type(payload::JSON, '$.market_data') IS NOT NULL),
k AS (SELECT batch_id, v, unnest(list_distinct(list_concat(
         CASE WHEN json_type(v, '$.market_data.current_price') = 'OBJECT' THEN json_keys(v, '$.market_data.current_price') ELSE [] END,
         CASE WHEN json_type(v, '$.market_data.market_cap') = 'OBJECT' THEN json_keys(v, '$.market_data.market_cap') ELSE [] END,
         CASE WHEN json_type(v, '$.market_data.total_volume') = 'OBJECT' THEN json_keys(v, '$.market_data.total_volume') ELSE [] END))) AS currency FROM j)
SELECT batch_id, CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN json_extract_string(v, '$.id') END AS coin_id, currency,
       CASE WHEN json_type(json_extract(v, '$.market_data.current_price'), '$."' || currency || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(json_extract(v, '$.market_data.current_price'), '$."' || currency || '"') AS DOUBLE) END AS price,
       CASE WHEN json_type(json_extract(v, '$.market_data.market_cap'), '$."' || currency || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(json_extract(v, '$.market_data.market_cap'), '$."' || currency || '"') AS DOUBLE) END AS market_cap,
       CASE WHEN json_type(json_extract(v, '$.market_data.total_volume'), '$."' || currency || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(json_extract(v, '$.market_data.total_volume'), '$."' || currency || '"') AS DOUBLE) END AS total_volume,
       CASE WHEN json_type(v, '$.market_data.price_change_percentage_24h') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(v, '$.market_data.price_change_percentage_24h') AS DOUBLE) END AS change_24h_pct
FROM k
