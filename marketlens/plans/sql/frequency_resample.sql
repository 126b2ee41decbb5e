-- Monthly averages of every series.
SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS period_start, avg(value) AS value
FROM (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1) GROUP BY ALL
