-- Covariance of every coin's contribution with the portfolio's return, over a grid of all days and coins.
WITH bars AS (SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1),
pairs AS (SELECT i.date, i.adj_close AS x, v.close AS v, max(i.adj_close) OVER (ORDER BY i.date) AS peak
  FROM bars i JOIN bars v ON v.date = i.date AND v.ticker = '^XVL' WHERE i.ticker = '^XMI' AND i.adj_close IS NOT NULL AND v.close IS NOT NULL),
regimes AS (SELECT date, CASE WHEN peak = 0 THEN NULL WHEN (x - peak) / peak * 100 > -20 THEN CASE WHEN v < 20 THEN 'Bull_Low_Vol' ELSE 'Bull_High_Vol' END
                              WHEN v < 30 THEN 'Bear_Medium_Vol' ELSE 'Bear_High_Vol' END AS market_regime FROM pairs),
points AS (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM price_history
  QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC, price DESC NULLS LAST, market_cap DESC NULLS LAST) = 1),
closes AS (SELECT * FROM points WHERE price IS NOT NULL QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, day ORDER BY timestamp DESC) = 1),
held AS (SELECT a.vs_currency, a.coin_id, a.day, b.market_cap AS cap, a.price / b.price - 1 AS ret
  FROM closes a JOIN closes b ON b.coin_id = a.coin_id AND b.vs_currency = a.vs_currency AND b.day = a.day - 1 WHERE b.price > 0 AND b.market_cap > 0),
totals AS (SELECT vs_currency, day, sum(cap) AS cap, sum(cap * ret) / sum(cap) AS ret FROM held GROUP BY ALL),
days AS (SELECT t.*, market_regime FROM totals t ASOF JOIN regimes r ON t.day >= r.date WHERE market_regime IS NOT NULL),
coins AS (SELECT DISTINCT vs_currency, market_regime, coin_id FROM held JOIN days USING (vs_currency, day)),
grid AS (SELECT vs_currency, market_regime, coin_id, d.ret AS total, h.coin_id IS NOT NULL AS is_held, coalesce(h.cap / d.cap, 0) AS weight, coalesce(h.cap / d.cap * h.ret, 0) AS part
  FROM days d JOIN coins c USING (vs_currency, market_regime) LEFT JOIN held h USING (vs_currency, day, coin_id))
SELECT vs_currency, market_regime, coin_id, count(*) FILTER (is_held) AS days_held, avg(weight) AS mean_weight,
       CASE WHEN min(total) < max(total) THEN covar_pop(part, total) / var_pop(total) END AS risk_share
FROM grid GROUP BY ALL
