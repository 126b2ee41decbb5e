-- Days without a price, found by listing all days, as runs.
WITH clock AS (SELECT max(fetch_datetime) AS now FROM price_history),
c AS (SELECT DISTINCT coin_id, vs_currency, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM price_history WHERE price IS NOT NULL),
f AS (SELECT coin_id, vs_currency, min(day) AS first FROM c GROUP BY ALL),
d AS (SELECT coin_id, vs_currency, CAST(unnest(generate_series(first, CAST(timezone('UTC', now) AS DATE) - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM f, clock),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY coin_id, vs_currency ORDER BY day) AS INTEGER) AS run FROM d ANTI JOIN c USING (coin_id, vs_currency, day)),
r AS (SELECT coin_id, vs_currency, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_days FROM g GROUP BY coin_id, vs_currency, run)
SELECT r.*, coalesce((SELECT CAST(min(n) AS VARCHAR) FROM unnest([1, 7, 14, 30, 90, 180, 365]) t(n)
  WHERE epoch_us(now) - n * 86400000000 <= epoch_us(gap_start::TIMESTAMP)), 'max') AS fetch_days FROM r, clock
