-- Whole-history annualised volatility of returns.
WITH kept AS (SELECT * FROM price_history QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC,
    price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST, data_source DESC NULLS LAST) = 1),
filled AS (
  SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY coin_id, vs_currency ORDER BY timestamp
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM kept
), r AS (
  SELECT *, lag(f) OVER (PARTITION BY coin_id, vs_currency ORDER BY timestamp) AS pf FROM filled
), returns AS (
  SELECT coin_id, vs_currency, timestamp, price, CASE WHEN pf = 0 THEN NULL ELSE f / pf - 1 END AS ret FROM r
)
SELECT coin_id, vs_currency, stddev_samp(ret) * sqrt(365) * 100 AS vol, count(ret) AS n_returns
FROM returns GROUP BY coin_id, vs_currency
