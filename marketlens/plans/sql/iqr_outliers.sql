-- Values beyond 1.5 interquartile ranges per series.
WITH kept AS (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1),
q AS (SELECT series_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, count(*) AS n_all FROM kept GROUP BY series_id),
o AS (SELECT k.series_id, k.date, k.value FROM kept k JOIN q USING (series_id)
      WHERE k.value < q1 - 1.5 * (q3 - q1) OR k.value > q3 + 1.5 * (q3 - q1))
SELECT o.series_id, count(*) AS n_outliers, count(*) * 100.0 / any_value(n_all) AS pct,
       count(*) * 100.0 / any_value(n_all) < 5 AS is_valid, 'warning' AS severity,
       (list(o.value ORDER BY o.date))[1:10] AS first_values
FROM o JOIN q USING (series_id) GROUP BY o.series_id
