-- Rolling 90-row correlation of daily returns per date and pair.
WITH kept AS (SELECT ticker, date, close FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1),
chosen AS (SELECT * FROM kept WHERE ticker IN ('^XMI', '^XVL', 'XGLD', 'XTN10', 'XDLR')),
common AS (SELECT * FROM chosen WHERE date IN (
  SELECT date FROM chosen GROUP BY date HAVING count(close) = 5)),
r AS (SELECT ticker, date, CASE WHEN lag(close) OVER w = 0 THEN NULL ELSE close / lag(close) OVER w - 1 END AS ret
      FROM common WINDOW w AS (PARTITION BY ticker ORDER BY date)),
pairs AS (SELECT a.date, a.ticker AS asset_a, b.ticker AS asset_b, a.ret AS ra, b.ret AS rb
          FROM r a JOIN r b ON a.date = b.date AND a.ticker <= b.ticker)
, w AS (
  SELECT date, asset_a, asset_b, count(*) OVER x AS n, count(ra) OVER x AS na, count(rb) OVER x AS nb,
         covar_samp(ra, rb) OVER x AS cv, stddev_samp(ra) OVER x AS sa, stddev_samp(rb) OVER x AS sb
  FROM pairs WINDOW x AS (PARTITION BY asset_a, asset_b ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
), c AS (
  SELECT date, asset_a, asset_b, cv / (sa * sb) AS corr FROM w
  WHERE n = 90 AND na = 90 AND nb = 90 AND sa * sb <> 0
)
SELECT * FROM c UNION ALL SELECT date, asset_b, asset_a, corr FROM c WHERE asset_a <> asset_b
