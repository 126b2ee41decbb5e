-- Observations as landed, unfiltered by default.
SELECT series_id, date, value, batch_id, seq FROM macro_observations
