-- Label of each daily volatility-index close.
SELECT date, close, CASE WHEN close IS NULL THEN NULL WHEN close < 20 THEN 'Low_Volatility'
  WHEN close < 30 THEN 'Medium_Volatility' ELSE 'High_Volatility' END AS label
FROM (SELECT * FROM daily_bars WHERE ticker = '^XVL'
      QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1)
