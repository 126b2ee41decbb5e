-- Each series as a map from date text to value.
SELECT series_id, map_from_entries(list(struct_pack(k := strftime(date, '%Y-%m-%d'), v := value))) AS values
FROM (SELECT * FROM macro_observations QUALIFY row_number() OVER (PARTITION BY series_id, date
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1) GROUP BY series_id
