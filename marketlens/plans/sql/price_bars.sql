-- Hourly and daily bars, each straight from the points.
WITH kept AS (SELECT * FROM price_history QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC, price DESC NULLS LAST, total_volume DESC NULLS LAST) = 1),
p AS (SELECT *, epoch_us(timestamp) AS us FROM kept WHERE price IS NOT NULL),
b AS (SELECT *, 'hourly' AS interval, us - us % 3600000000 AS s FROM p UNION ALL SELECT *, 'daily', us - us % 86400000000 FROM p)
SELECT coin_id, vs_currency, interval, make_timestamptz(s) AS bar_start, arg_min(price, us) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, us) AS close, arg_max_null(total_volume, us) AS volume, count(*) AS n_points
FROM b GROUP BY ALL
