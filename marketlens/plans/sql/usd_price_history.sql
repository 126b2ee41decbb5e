-- Prices in dollars by the day's median rate, or the latest earlier one.
WITH kept AS (SELECT * FROM price_history QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC, price DESC NULLS LAST) = 1),
q AS (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM kept),
rates AS (SELECT a.vs_currency, a.day AS rate_day, median(a.price / b.price) AS rate FROM q a JOIN q b ON a.coin_id = b.coin_id AND a.timestamp = b.timestamp AND b.vs_currency = 'usd'
  WHERE a.vs_currency <> 'usd' AND a.price > 0 AND b.price > 0 GROUP BY ALL UNION ALL SELECT DISTINCT 'usd', day, 1.0 FROM q)
SELECT coin_id, q.vs_currency, timestamp, price, rate, rate_day, price / rate AS price_usd FROM q ASOF LEFT JOIN rates r ON q.vs_currency = r.vs_currency AND q.day >= r.rate_day
