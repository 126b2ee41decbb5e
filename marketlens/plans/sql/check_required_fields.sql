-- Required keys of every landed market record.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'markets' GROUP BY batch_id),
a AS (SELECT *, from_json(payload::JSON, '["json"]') AS arr FROM p WHERE json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'),
recs AS (SELECT batch_id, fetch_datetime, vs_currency, unnest(arr) AS r, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS seq FROM a),
rk AS (SELECT *, CAST(batch_id AS VARCHAR) || ':' || CAST(seq AS VARCHAR) AS record_key FROM recs)
SELECT record_key, len(list_sort(list_filter(['id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume'], lambda k: NOT list_contains(CASE WHEN json_type(r) = 'OBJECT' THEN json_keys(r) ELSE [] END, k)))) = 0 AS is_valid, CASE WHEN len(list_sort(list_filter(['id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume'], lambda k: NOT list_contains(CASE WHEN json_type(r) = 'OBJECT' THEN json_keys(r) ELSE [] END, k)))) = 0 THEN 'info' ELSE 'error' END AS severity,
       list_sort(list_filter(['id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume'], lambda k: NOT list_contains(CASE WHEN json_type(r) = 'OBJECT' THEN json_keys(r) ELSE [] END, k))) AS missing
FROM rk
