-- Returns between neighbouring regime days, summed up by regime.
WITH regimes AS (WITH kept AS (
  SELECT * FROM daily_bars
  WHERE ticker IN ('^XMI', '^XVL')
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1
), aligned AS (
  SELECT i.date, i.adj_close AS sp500_close, v.close AS vix_close
  FROM kept i JOIN kept v ON i.date = v.date
  WHERE i.ticker = '^XMI' AND v.ticker = '^XVL' AND i.adj_close IS NOT NULL AND v.close IS NOT NULL
), dd AS (
  SELECT *, max(sp500_close) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM aligned
), labelled AS (
  SELECT date, sp500_close, vix_close,
         CASE WHEN peak = 0 THEN NULL ELSE (sp500_close - peak) / peak * 100 END AS drawdown
  FROM dd
), l2 AS (
  SELECT *,
         CASE WHEN drawdown IS NULL THEN NULL WHEN drawdown <= -20 THEN 'Bear' ELSE 'Bull' END AS bull_bear_regime,
         CASE WHEN vix_close < 20 THEN 'Low_Volatility' WHEN vix_close < 30 THEN 'Medium_Volatility'
              ELSE 'High_Volatility' END AS vix_regime
  FROM labelled
)
SELECT *,
       CASE WHEN bull_bear_regime IS NULL THEN NULL
            WHEN bull_bear_regime = 'Bull' AND vix_regime = 'Low_Volatility' THEN 'Bull_Low_Vol'
            WHEN bull_bear_regime = 'Bull' THEN 'Bull_High_Vol'
            WHEN vix_regime = 'High_Volatility' THEN 'Bear_High_Vol'
            ELSE 'Bear_Medium_Vol' END AS market_regime
FROM l2),
closes AS (SELECT coin_id, vs_currency, CAST(timezone('UTC', timestamp) AS DATE) AS day, arg_max(price, timestamp) AS close
  FROM (SELECT * FROM price_history QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp
        ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC, price DESC NULLS LAST) = 1) WHERE price IS NOT NULL GROUP BY ALL),
idx AS (SELECT date, market_regime, sp500_close AS x, lag(date) OVER (ORDER BY date) AS before, lag(sp500_close) OVER (ORDER BY date) AS x0 FROM regimes),
r AS (SELECT a.coin_id, a.vs_currency, market_regime, a.close / b.close - 1 AS ret, x / x0 - 1 AS ix
  FROM idx JOIN closes a ON a.day = date JOIN closes b ON b.day = before AND b.coin_id = a.coin_id AND b.vs_currency = a.vs_currency WHERE b.close <> 0 AND x0 <> 0)
SELECT coin_id, vs_currency, market_regime, count(*) AS n_days, avg(ret) AS mean_return, stddev_samp(ret) AS volatility,
       CASE WHEN min(ret) < max(ret) AND min(ix) < max(ix) THEN covar_samp(ret, ix) / (stddev_samp(ret) * stddev_samp(ix)) END AS index_corr
FROM r GROUP BY ALL
