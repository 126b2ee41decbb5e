-- Share of missing values per series that has any.
WITH s AS (SELECT series_id, count(*) FILTER (WHERE value IS NULL) AS nulls, count(*) AS n FROM (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1) GROUP BY series_id)
SELECT series_id, nulls * 100.0 / n AS missing_pct, nulls * 100.0 / n < 10 AS is_valid,
       CASE WHEN nulls * 100.0 / n < 10 THEN 'warning' ELSE 'error' END AS severity
FROM s WHERE nulls > 0
