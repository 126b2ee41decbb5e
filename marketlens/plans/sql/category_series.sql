-- Up to 1000 series of the largest category, by id.
WITH top AS (SELECT category_id FROM series_catalog WHERE category_id IS NOT NULL
             GROUP BY category_id ORDER BY count(*) DESC, category_id LIMIT 1)
SELECT series_id, title, frequency FROM series_catalog WHERE category_id = (SELECT category_id FROM top)
ORDER BY series_id LIMIT 1000
