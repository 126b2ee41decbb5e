-- Newest batch of every landed dataset.
SELECT kind, identifier, vs_currency, arg_max(batch_id, (fetch_datetime, batch_id)) AS batch_id, max(fetch_datetime) AS fetch_datetime,
       count(DISTINCT batch_id) AS n_batches
FROM landed_payloads GROUP BY kind, identifier, vs_currency
