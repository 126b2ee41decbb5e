-- The latest bar of every ticker and date with every price field present.
WITH kept AS (SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1)
SELECT ticker, date, open, high, low, close, adj_close, volume FROM kept
WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high) AND low IS NOT NULL AND NOT isnan(low)
  AND close IS NOT NULL AND NOT isnan(close) AND adj_close IS NOT NULL AND NOT isnan(adj_close)
