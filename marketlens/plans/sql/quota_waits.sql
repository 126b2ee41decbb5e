-- Seconds each call would have waited for its client's minute and day quotas.
WITH c AS (SELECT request_id, client, ts, epoch_us(ts) AS t FROM request_log),
w AS (
  SELECT request_id, client, ts, t,
         count(*) OVER m AS n60, min(t) OVER m AS o60,
         count(*) OVER d AS n86400, min(t) OVER d AS o86400
  FROM c
  WINDOW m AS (PARTITION BY client ORDER BY t RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING),
         d AS (PARTITION BY client ORDER BY t RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
), q AS (
  SELECT *, CASE client WHEN 'crypto_free' THEN 50 WHEN 'crypto_pro' THEN 500 WHEN 'macro' THEN 120 END AS l60,
            CASE client WHEN 'macro' THEN 120000 END AS l86400
  FROM w
)
SELECT request_id, client, ts,
       greatest(coalesce(CASE WHEN n60 >= l60 THEN (o60 + 60000000 - t) / 1e6 END, 0.0),
                coalesce(CASE WHEN n86400 >= l86400 THEN (o86400 + 86400000000 - t) / 1e6 END, 0.0), 0.0) AS wait_s
FROM q
