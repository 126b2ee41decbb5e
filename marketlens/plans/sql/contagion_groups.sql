-- Links of a quarter by correlation of returns, followed until no new ticker is reached.
WITH RECURSIVE bars AS (SELECT ticker, date, close FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_datetime DESC, batch_id DESC) = 1),
asked AS (SELECT DISTINCT least(ticker_a, ticker_b) AS a, greatest(ticker_a, ticker_b) AS b FROM asset_pairs WHERE ticker_a <> ticker_b),
both_ AS (SELECT p.a, p.b, x.date, x.close AS ca, y.close AS cb FROM asked p JOIN bars x ON x.ticker = p.a JOIN bars y ON y.ticker = p.b AND y.date = x.date
          WHERE x.close IS NOT NULL AND y.close IS NOT NULL),
r AS (SELECT a, b, date, CASE WHEN lag(ca) OVER w <> 0 THEN ca / lag(ca) OVER w - 1 END AS ra, CASE WHEN lag(cb) OVER w <> 0 THEN cb / lag(cb) OVER w - 1 END AS rb
      FROM both_ WINDOW w AS (PARTITION BY a, b ORDER BY date)),
links AS (SELECT date_trunc('quarter', date)::DATE AS q, a, b FROM r WHERE ra IS NOT NULL AND rb IS NOT NULL GROUP BY ALL
  HAVING count(*) >= 30 AND CASE WHEN min(ra) < max(ra) AND min(rb) < max(rb) THEN covar_samp(ra, rb) / (stddev_samp(ra) * stddev_samp(rb)) END >= 0.5),
both_ways AS (SELECT q, a, b FROM links UNION SELECT q, b, a FROM links),
reached AS (SELECT q, a AS ticker, a AS other FROM both_ways UNION SELECT r.q, r.ticker, l.b FROM reached r JOIN both_ways l ON l.q = r.q AND l.a = r.other)
SELECT q AS quarter_start, ticker, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
