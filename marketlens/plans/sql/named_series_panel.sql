-- Long panel of every registry alias from 2020-01-01.
WITH kept AS (SELECT * FROM (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1) WHERE date >= DATE '2020-01-01'),
named AS (SELECT r.series_name, k.date, k.value FROM kept k JOIN series_registry r USING (series_id)),
dates AS (SELECT DISTINCT date FROM named)
SELECT d.date, r.series_name, n.value
FROM dates d CROSS JOIN (SELECT series_name FROM series_registry) r
LEFT JOIN named n ON n.date = d.date AND n.series_name = r.series_name
