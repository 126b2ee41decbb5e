-- Regimes of every ticker, each with its own running peak, and the moves between them.
WITH kept AS (SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1),
p AS (SELECT i.ticker, i.date, i.adj_close AS x, v.close AS v, max(i.adj_close) OVER (PARTITION BY i.ticker ORDER BY i.date) AS peak
  FROM kept i JOIN kept v ON v.date = i.date AND v.ticker = '^XVL' WHERE i.ticker <> '^XVL' AND i.adj_close IS NOT NULL AND v.close IS NOT NULL),
r AS (SELECT ticker, date, CASE WHEN peak = 0 OR (x - peak) / peak * 100 > -20 THEN CASE WHEN v < 20 THEN 'Bull_Low_Vol' ELSE 'Bull_High_Vol' END
                                WHEN v < 30 THEN 'Bear_Medium_Vol' ELSE 'Bear_High_Vol' END AS regime FROM p),
m AS (SELECT ticker, regime AS from_regime, lead(regime) OVER (PARTITION BY ticker ORDER BY date) AS to_regime FROM r)
SELECT ticker, from_regime, to_regime, count(*) AS moves FROM m WHERE to_regime IS NOT NULL GROUP BY ALL
