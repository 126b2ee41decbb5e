-- Latest bar per (ticker, date), then the index adjusted close paired with the volatility close.
WITH kept AS (
  SELECT * FROM daily_bars
  WHERE ticker IN ('^XMI', '^XVL')
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1
)
SELECT i.date, i.adj_close AS index_close, v.close AS vol_close
FROM kept i JOIN kept v ON i.date = v.date
WHERE i.ticker = '^XMI' AND v.ticker = '^XVL' AND i.adj_close IS NOT NULL AND v.close IS NOT NULL
