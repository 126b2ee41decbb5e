-- Series matching 'consumer prices' by id or title, most popular first.
SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, series_id) AS pos, series_id, title, popularity
FROM series_catalog
WHERE (contains(lower(series_id), 'consumer') OR contains(lower(title), 'consumer'))
  AND (contains(lower(series_id), 'prices') OR contains(lower(title), 'prices'))
ORDER BY popularity DESC NULLS LAST, series_id LIMIT 100
