-- Series count, sorted aliases and rows of the named panel.
WITH kept AS (SELECT * FROM (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1) WHERE date >= DATE '2020-01-01'),
named AS (SELECT r.series_name, k.date FROM kept k JOIN series_registry r USING (series_id)),
dates AS (SELECT count(DISTINCT date) AS n FROM named)
SELECT count(*) AS num_series, coalesce(list_sort(list(series_name)), []::VARCHAR[]) AS series_names,
       coalesce(count(*) * any_value(d.n), 0) AS n_rows
FROM series_registry, dates d
