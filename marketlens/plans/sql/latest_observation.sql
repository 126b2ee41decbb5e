-- Latest observation per series with and without nulls.
WITH kept AS (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1)
SELECT series_id, max(date) AS last_date, arg_max_null(value, date) AS last_value,
       max(date) FILTER (WHERE value IS NOT NULL) AS last_valid_date,
       arg_max(value, date) FILTER (WHERE value IS NOT NULL) AS last_valid_value
FROM kept GROUP BY series_id
