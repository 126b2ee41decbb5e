-- Correlation of daily returns for every ordered pair of the five hot tickers.
WITH kept AS (SELECT ticker, date, close FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1),
chosen AS (SELECT * FROM kept WHERE ticker IN ('^XMI', '^XVL', 'XGLD', 'XTN10', 'XDLR')),
common AS (SELECT * FROM chosen WHERE date IN (
  SELECT date FROM chosen GROUP BY date HAVING count(close) = 5)),
r AS (SELECT ticker, date, CASE WHEN lag(close) OVER w = 0 THEN NULL ELSE close / lag(close) OVER w - 1 END AS ret
      FROM common WINDOW w AS (PARTITION BY ticker ORDER BY date)),
pairs AS (SELECT a.date, a.ticker AS asset_a, b.ticker AS asset_b, a.ret AS ra, b.ret AS rb
          FROM r a JOIN r b ON a.date = b.date AND a.ticker <= b.ticker)
, m AS (
  SELECT asset_a, asset_b,
         CASE WHEN stddev_samp(ra) FILTER (WHERE ra IS NOT NULL AND rb IS NOT NULL) * stddev_samp(rb) FILTER (WHERE ra IS NOT NULL AND rb IS NOT NULL) = 0 THEN NULL
              ELSE covar_samp(ra, rb) FILTER (WHERE ra IS NOT NULL AND rb IS NOT NULL)
                   / (stddev_samp(ra) FILTER (WHERE ra IS NOT NULL AND rb IS NOT NULL) * stddev_samp(rb) FILTER (WHERE ra IS NOT NULL AND rb IS NOT NULL)) END AS corr,
         count(*) FILTER (WHERE ra IS NOT NULL AND rb IS NOT NULL) AS n
  FROM pairs GROUP BY asset_a, asset_b
)
SELECT asset_a, asset_b, corr, n FROM m
UNION ALL SELECT asset_b, asset_a, corr, n FROM m WHERE asset_a <> asset_b
