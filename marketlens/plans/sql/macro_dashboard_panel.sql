-- Monthly values of every alias with year-over-year growth.
WITH kept AS (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1),
named AS (SELECT r.series_name, k.date, k.value FROM kept k JOIN series_registry r USING (series_id)),
monthly AS (
  SELECT series_name, CAST(date_trunc('month', date) AS DATE) AS month,
         arg_max(value, date) FILTER (WHERE value IS NOT NULL) AS value
  FROM named GROUP BY ALL HAVING count(value) > 0
)
SELECT a.series_name, a.month, a.value,
       CASE WHEN b.value = 0 THEN NULL ELSE (a.value / b.value - 1) * 100 END AS yoy
FROM monthly a LEFT JOIN monthly b ON a.series_name = b.series_name AND b.month = a.month - INTERVAL 12 MONTH
