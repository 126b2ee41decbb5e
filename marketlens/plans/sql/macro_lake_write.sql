-- Observations as written to the macro lake, by category.
SELECT o.series_id, o.date, o.value, o.batch_id, o.seq, CASE WHEN r.series_name IS NULL THEN 'root'
            WHEN r.series_name IN ('fed_funds_rate', '10y_treasury', '2y_treasury') THEN 'interest_rates'
            WHEN r.series_name IN ('cpi', 'core_cpi', 'pce', 'core_pce') THEN 'inflation'
            WHEN r.series_name IN ('unemployment_rate', 'nonfarm_payrolls') THEN 'employment'
            WHEN r.series_name IN ('gdp', 'real_gdp', 'gdp_growth') THEN 'gdp'
            ELSE 'markets' END AS category, CAST(o.fetch_datetime AS DATE) AS fetch_date
FROM macro_observations o LEFT JOIN series_registry r USING (series_id)
