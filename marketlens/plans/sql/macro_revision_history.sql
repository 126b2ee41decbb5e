-- Versions of every observation.
WITH a AS (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date, fetch_datetime ORDER BY batch_id DESC, seq DESC, value DESC NULLS LAST) = 1),
b AS (SELECT *, row_number() OVER w AS i, lag(value) OVER w AS before FROM a WINDOW w AS (PARTITION BY series_id, date ORDER BY fetch_datetime))
SELECT series_id, date, row_number() OVER w AS version, value, fetch_datetime AS valid_from, lead(fetch_datetime) OVER w AS valid_to
FROM b WHERE i = 1 OR value IS DISTINCT FROM before WINDOW w AS (PARTITION BY series_id, date ORDER BY fetch_datetime)
