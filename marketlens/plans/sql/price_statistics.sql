-- Per coin summary of its price history.
WITH kept AS (SELECT * FROM price_history QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC,
    price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST, data_source DESC NULLS LAST) = 1),
s AS (
  SELECT coin_id, vs_currency, arg_max_null(price, timestamp) AS last, arg_min_null(price, timestamp) AS first,
         min(price) AS min, max(price) AS max, avg(price) AS mean, stddev_samp(price) AS std
  FROM kept GROUP BY coin_id, vs_currency
)
SELECT coin_id, vs_currency, last, min, max, mean, std,
       CASE WHEN first = 0 THEN NULL ELSE (last / first - 1) * 100 END AS ret,
       CASE WHEN mean = 0 THEN NULL ELSE std / mean * 100 END AS cv
FROM s
