-- Per series: count, first and last date and last value.
SELECT series_id, count(*) AS n_obs, min(date) AS first_date, max(date) AS last_date, arg_max_null(value, date) AS last_value
FROM (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1) GROUP BY series_id
