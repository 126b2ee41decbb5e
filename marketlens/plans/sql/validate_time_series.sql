-- Quality suite per macro series.
WITH kept AS (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1),
miss AS (SELECT series_id, count(*) FILTER (WHERE value IS NULL) AS nulls, count(*) AS n FROM kept GROUP BY series_id),
outl AS (WITH kept AS (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1),
q AS (SELECT series_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, count(*) AS n_all FROM kept GROUP BY series_id),
o AS (SELECT k.series_id, k.date, k.value FROM kept k JOIN q USING (series_id)
      WHERE k.value < q1 - 1.5 * (q3 - q1) OR k.value > q3 + 1.5 * (q3 - q1))
SELECT o.series_id, count(*) AS n_outliers, count(*) * 100.0 / any_value(n_all) AS pct,
       count(*) * 100.0 / any_value(n_all) < 5 AS is_valid, 'warning' AS severity,
       (list(o.value ORDER BY o.date))[1:10] AS first_values
FROM o JOIN q USING (series_id) GROUP BY o.series_id),
ord AS (
  SELECT series_id, bool_and(prev IS NULL OR date >= prev) AS ok FROM (
    SELECT series_id, date, lag(date) OVER (PARTITION BY series_id ORDER BY fetch_datetime, batch_id, seq, date) AS prev
    FROM macro_observations) GROUP BY series_id
)
SELECT series_id, 'missing_rate' AS rule, nulls * 100.0 / n < 10 AS is_valid,
       CASE WHEN nulls * 100.0 / n < 10 THEN 'warning' ELSE 'error' END AS severity FROM miss WHERE nulls > 0
UNION ALL
SELECT series_id, 'duplicate_times', false, 'warning' FROM macro_observations GROUP BY series_id HAVING count(*) > count(DISTINCT date)
UNION ALL
SELECT series_id, 'outliers', is_valid, severity FROM outl
UNION ALL
SELECT series_id, 'order', ok, 'info' FROM ord
UNION ALL
SELECT NULL, 'empty', false, 'error' WHERE NOT EXISTS (SELECT 1 FROM macro_observations)
