-- Lake category of every registry series.
SELECT series_name, series_id,
       CASE WHEN series_name IN ('fed_funds_rate', '10y_treasury', '2y_treasury') THEN 'interest_rates'
            WHEN series_name IN ('cpi', 'core_cpi', 'pce', 'core_pce') THEN 'inflation'
            WHEN series_name IN ('unemployment_rate', 'nonfarm_payrolls') THEN 'employment'
            WHEN series_name IN ('gdp', 'real_gdp', 'gdp_growth') THEN 'gdp'
            ELSE 'markets' END AS category
FROM series_registry
