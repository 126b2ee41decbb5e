-- Trailing-window call counts per client with quota used.
SELECT a.request_id, a.client,
       count(*) FILTER (WHERE b.ts >= a.ts - INTERVAL 1 SECOND) AS calls_1s,
       count(*) FILTER (WHERE b.ts >= a.ts - INTERVAL 60 SECOND) AS calls_60s,
       count(*) FILTER (WHERE b.ts >= a.ts - INTERVAL 3600 SECOND) AS calls_3600s,
       count(*) AS calls_86400s,
       count(*) FILTER (WHERE b.ts >= a.ts - INTERVAL 60 SECOND) * 100.0 /
         CASE a.client WHEN 'crypto_free' THEN 50 WHEN 'crypto_pro' THEN 500 WHEN 'macro' THEN 120 END AS pct_minute,
       CASE WHEN a.client = 'macro' THEN count(*) * 100.0 / 120000 END AS pct_day
FROM request_log a JOIN request_log b
  ON a.client = b.client AND b.ts <= a.ts AND b.ts >= a.ts - INTERVAL 86400 SECOND
GROUP BY a.request_id, a.client, a.ts
