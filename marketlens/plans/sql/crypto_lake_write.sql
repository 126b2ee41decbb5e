-- Price history as written to the crypto lake.
SELECT coin_id, vs_currency, timestamp, price, batch_id, seq, 'prices' AS dataset, CAST(fetch_datetime AS DATE) AS fetch_date
FROM price_history
