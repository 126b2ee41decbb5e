-- Percent drawdown from the running peak of every ticker's close.
WITH kept AS (SELECT * FROM (SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1) WHERE close IS NOT NULL),
p AS (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM kept)
SELECT ticker, date, close, CASE WHEN peak = 0 THEN NULL ELSE (close - peak) / peak * 100 END AS drawdown FROM p
