-- Closes with the regime in force and every indicator as known by the end of the day, found by
-- comparing each day with all fetches before its end.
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
days AS (SELECT DISTINCT day FROM closes),
fetched AS (SELECT r.series_name, o.* FROM macro_observations o JOIN series_registry r USING (series_id) WHERE series_name IN ('fed_funds_rate', 'cpi', 'unemployment_rate', 'gdp', '10y_treasury', '2y_treasury', 'core_cpi', 'pce')),
versions AS (SELECT day, series_name, date, arg_max_null(value, row(fetch_datetime, batch_id, seq)) AS value
  FROM days JOIN fetched ON CAST(timezone('UTC', fetch_datetime) AS DATE) <= day GROUP BY ALL),
known AS (SELECT day, series_name, arg_max(value, date) AS value FROM versions WHERE value IS NOT NULL GROUP BY ALL),
wide AS (SELECT day, max(value) FILTER (series_name = 'fed_funds_rate') AS "fed_funds_rate", max(value) FILTER (series_name = 'cpi') AS "cpi", max(value) FILTER (series_name = 'unemployment_rate') AS "unemployment_rate", max(value) FILTER (series_name = 'gdp') AS "gdp", max(value) FILTER (series_name = '10y_treasury') AS "10y_treasury", max(value) FILTER (series_name = '2y_treasury') AS "2y_treasury", max(value) FILTER (series_name = 'core_cpi') AS "core_cpi", max(value) FILTER (series_name = 'pce') AS "pce" FROM known GROUP BY day),
labels AS (SELECT day, arg_max_null(market_regime, date) AS market_regime FROM days JOIN regimes ON date <= day GROUP BY day)
SELECT coin_id, vs_currency, c.day, close, market_regime, "fed_funds_rate", "cpi", "unemployment_rate", "gdp", "10y_treasury", "2y_treasury", "core_cpi", "pce"
FROM closes c LEFT JOIN labels l ON l.day = c.day LEFT JOIN wide w ON w.day = c.day
