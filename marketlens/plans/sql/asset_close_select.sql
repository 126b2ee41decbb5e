-- Closes of named tickers from 2015-01-01 to 2025-01-01 with readable names.
WITH names(ticker, asset) AS (VALUES ('^XMI', 'equity_index'), ('^XVL', 'volatility'), ('XGLD', 'gold'),
                                     ('XTN10', 'treasury_10y'), ('XDLR', 'dollar'))
SELECT n.asset, k.date, k.close
FROM (SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1) k JOIN names n USING (ticker)
WHERE k.date BETWEEN DATE '2015-01-01' AND DATE '2025-01-01'
