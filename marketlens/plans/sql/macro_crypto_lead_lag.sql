-- Monthly coin returns against monthly changes of the indicators, each lag joined by itself.
WITH prices AS (SELECT *, date_trunc('month', timezone('UTC', timestamp))::DATE AS month FROM price_history
  QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC, price DESC NULLS LAST) = 1),
p AS (SELECT coin_id, vs_currency, month, arg_max(price, timestamp) AS price FROM prices WHERE price IS NOT NULL GROUP BY ALL),
r AS (SELECT a.coin_id, a.vs_currency, a.month, a.price / b.price - 1 AS ret FROM p a JOIN p b
  ON b.coin_id = a.coin_id AND b.vs_currency = a.vs_currency AND b.month = a.month - INTERVAL 1 MONTH WHERE b.price <> 0),
observed AS (SELECT *, date_trunc('month', date)::DATE AS month FROM macro_observations
  QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1),
m AS (SELECT series_name, month, arg_max(value, date) AS value FROM observed JOIN series_registry USING (series_id) WHERE value IS NOT NULL GROUP BY ALL),
c AS (SELECT a.series_name, a.month, a.value - b.value AS change FROM m a JOIN m b ON b.series_name = a.series_name AND b.month = a.month - INTERVAL 1 MONTH)
SELECT coin_id, vs_currency, series_name, CAST(l AS INT) AS lag, count(*) AS n_months,
       CASE WHEN min(ret) < max(ret) AND min(change) < max(change) THEN covar_samp(ret, change) / (stddev_samp(ret) * stddev_samp(change)) END AS corr
FROM r CROSS JOIN range(-3, 4) lags(l) JOIN c ON c.month = r.month + to_months(CAST(l AS INT)) GROUP BY ALL HAVING count(*) >= 12
