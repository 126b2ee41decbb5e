-- Observations beyond the first per date, per series.
SELECT series_id, count(*) - count(DISTINCT date) AS n_duplicates, false AS is_valid, 'warning' AS severity
FROM macro_observations GROUP BY series_id HAVING count(*) - count(DISTINCT date) > 0
