-- Per series: last, min, max, mean, deviation and change first to last.
WITH kept AS (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1),
s AS (SELECT series_id, arg_max_null(value, date) AS last, arg_min_null(value, date) AS first, min(value) AS min, max(value) AS max,
             avg(value) AS mean, stddev_samp(value) AS std FROM kept GROUP BY series_id)
SELECT series_id, last, min, max, mean, std, CASE WHEN first = 0 THEN NULL ELSE (last / first - 1) * 100 END AS change_pct FROM s
