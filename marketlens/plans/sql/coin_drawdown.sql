-- Deepest drawdown per coin and currency and when it was first reached.
WITH kept AS (SELECT * FROM (SELECT * FROM price_history QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC,
    price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST, data_source DESC NULLS LAST) = 1) WHERE price IS NOT NULL),
p AS (SELECT *, max(price) OVER (PARTITION BY coin_id, vs_currency ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM kept),
d AS (SELECT *, CASE WHEN peak = 0 THEN NULL ELSE (price - peak) / peak * 100 END AS dd FROM p),
m AS (SELECT coin_id, vs_currency, min(dd) AS max_drawdown, count(*) AS n_points FROM d GROUP BY ALL)
SELECT m.coin_id, m.vs_currency, m.max_drawdown,
       (SELECT min(timestamp) FROM d WHERE d.coin_id = m.coin_id AND d.vs_currency = m.vs_currency AND d.dd = m.max_drawdown) AS trough_time,
       m.n_points
FROM m
