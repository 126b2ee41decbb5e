-- Catalog records of the registry's series ids.
SELECT r.series_id, c.series_id IS NOT NULL AS found, c.title, c.units, c.frequency, c.last_updated, c.popularity
FROM series_registry r LEFT JOIN series_catalog c ON c.series_id = r.series_id
