-- Bull or bear label of every ticker's close from its drawdown off the running peak.
WITH kept AS (SELECT * FROM (SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1) WHERE close IS NOT NULL),
p AS (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM kept),
d AS (SELECT ticker, date, CASE WHEN peak = 0 THEN NULL ELSE (close - peak) / peak * 100 END AS drawdown FROM p)
SELECT ticker, date, drawdown,
       CASE WHEN drawdown IS NULL THEN NULL WHEN drawdown <= -20 THEN 'Bear' ELSE 'Bull' END AS bull_bear_regime
FROM d
