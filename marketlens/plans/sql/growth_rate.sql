-- Percent change over 12 observations per series, nulls carried forward.
WITH kept AS (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1),
f AS (SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fv FROM kept),
l AS (SELECT *, lag(fv, 12) OVER (PARTITION BY series_id ORDER BY date) AS pv FROM f)
SELECT series_id, date, value, CASE WHEN pv = 0 THEN NULL ELSE (fv / pv - 1) * 100 END AS growth FROM l
