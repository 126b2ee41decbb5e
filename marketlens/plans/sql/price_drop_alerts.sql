-- Unbroken runs of prices a tenth or more below the high of 24 hours.
WITH points AS (SELECT * FROM price_history
  QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC, price DESC NULLS LAST) = 1),
highs AS (SELECT coin_id, vs_currency, timestamp, price, max(price) OVER (PARTITION BY coin_id, vs_currency ORDER BY timestamp
          RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS high FROM points WHERE price IS NOT NULL),
f AS (SELECT *, high > 0 AND price <= 0.9 * high * (1 + 1e-9) AS falling FROM highs),
g AS (SELECT *, count(*) FILTER (NOT falling) OVER (PARTITION BY coin_id, vs_currency ORDER BY timestamp) AS run,
             min(CASE WHEN NOT falling THEN timestamp END) OVER (PARTITION BY coin_id, vs_currency ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after FROM f)
SELECT coin_id, vs_currency, min(timestamp) AS alert_time, arg_min(price, timestamp) AS price, arg_min(high, timestamp) AS high_24h, min(price) AS lowest_price, min(after) AS recovered_at
FROM g WHERE falling GROUP BY coin_id, vs_currency, run
