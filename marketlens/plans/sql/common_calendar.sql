-- Closes of four tickers on dates where all four have a close.
WITH kept AS (SELECT ticker, date, close FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1),
chosen AS (SELECT * FROM kept WHERE ticker IN ('^XMI', 'XGLD', 'XTN10', 'XDLR'))
SELECT ticker, date, close FROM chosen
WHERE date IN (SELECT date FROM chosen GROUP BY date HAVING count(close) = 4)
