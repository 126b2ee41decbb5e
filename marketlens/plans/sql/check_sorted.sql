-- Whether each price batch's timestamps never decrease in seq order.
WITH l AS (SELECT batch_id, timestamp, lag(timestamp) OVER (PARTITION BY batch_id ORDER BY seq, timestamp) AS prev,
                  row_number() OVER (PARTITION BY batch_id ORDER BY seq, timestamp) AS rn FROM price_history)
SELECT batch_id, bool_and(CASE WHEN rn = 1 THEN timestamp IS NOT NULL ELSE timestamp IS NOT NULL AND (prev IS NULL OR timestamp >= prev) END) AS is_valid,
       'info' AS severity
FROM l GROUP BY batch_id
