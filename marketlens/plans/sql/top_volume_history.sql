-- Daily volume history of the five coins with the largest total volume.
WITH kept AS (
  SELECT * FROM price_history WHERE vs_currency = 'usd'
  QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC,
    price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST, data_source DESC NULLS LAST) = 1
), top AS (
  SELECT coin_id FROM kept GROUP BY coin_id ORDER BY sum(total_volume) DESC NULLS LAST, coin_id LIMIT 5
)
SELECT coin_id, CAST(timestamp AS DATE) AS day, arg_max_null(total_volume, timestamp) AS volume
FROM kept WHERE coin_id IN (SELECT coin_id FROM top) GROUP BY ALL
