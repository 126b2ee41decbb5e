-- Bull/bear, volatility and combined labels of every paired trading day.
SELECT date, bull_bear_regime, vix_regime, market_regime FROM (
WITH kept AS (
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
FROM l2
)
