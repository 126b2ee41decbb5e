-- Three series side by side on date.
WITH kept AS (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1)
SELECT date,
       max(value) FILTER (WHERE series_id = 'PRFFR') AS PRFFR,
       max(value) FILTER (WHERE series_id = 'CPXALL') AS CPXALL,
       max(value) FILTER (WHERE series_id = 'JOBRATE') AS JOBRATE
FROM kept WHERE series_id IN ('PRFFR', 'CPXALL', 'JOBRATE') GROUP BY date
