-- Least-squares trend line per series against observation number.
WITH kept AS (SELECT * FROM (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1) WHERE value IS NOT NULL),
x AS (SELECT series_id, date, value, row_number() OVER (PARTITION BY series_id ORDER BY date) - 1 AS x FROM kept),
fit AS (SELECT series_id, regr_slope(value, x) AS slope, regr_intercept(value, x) AS intercept, count(*) AS n FROM x GROUP BY series_id)
SELECT x.series_id, x.date, x.x, x.value, slope, intercept, intercept + slope * x.x AS fitted
FROM x JOIN fit USING (series_id) WHERE n >= 2
