-- Rolling 90-row correlation of every asked pair, each computed by itself.
WITH kept AS (SELECT ticker, date, close FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1),
both_ AS (SELECT p.*, a.date, a.close AS ca, b.close AS cb FROM asset_pairs p JOIN kept a ON a.ticker = p.ticker_a JOIN kept b ON b.ticker = p.ticker_b AND b.date = a.date
          WHERE a.close IS NOT NULL AND b.close IS NOT NULL),
r AS (SELECT *, CASE WHEN lag(ca) OVER w <> 0 THEN ca / lag(ca) OVER w - 1 END AS ra, CASE WHEN lag(cb) OVER w <> 0 THEN cb / lag(cb) OVER w - 1 END AS rb
      FROM both_ WINDOW w AS (PARTITION BY pair_id ORDER BY date)),
s AS (SELECT *, count(ra) OVER x AS na, count(rb) OVER x AS nb, min(ra) OVER x < max(ra) OVER x AND min(rb) OVER x < max(rb) OVER x AS vary,
             covar_samp(ra, rb) OVER x AS cv, stddev_samp(ra) OVER x AS sa, stddev_samp(rb) OVER x AS sb
      FROM r WINDOW x AS (PARTITION BY pair_id ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW))
SELECT pair_id, date, ticker_a, ticker_b, cv / (sa * sb) AS corr FROM s WHERE na = 90 AND nb = 90 AND vary
