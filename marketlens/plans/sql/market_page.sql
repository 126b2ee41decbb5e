-- Second page of 100 coins of the newest usd snapshot by market cap.
WITH latest AS (SELECT vs_currency, arg_max(batch_id, (fetch_datetime, batch_id)) AS batch_id FROM market_snapshot GROUP BY vs_currency),
rows AS (SELECT s.* FROM market_snapshot s JOIN latest l USING (vs_currency, batch_id) WHERE s.vs_currency = 'usd'
         QUALIFY row_number() OVER (PARTITION BY s.batch_id, s.coin_id ORDER BY s.seq) = 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY market_cap_usd DESC NULLS LAST, coin_id) AS pos FROM rows)
SELECT pos, coin_id, market_cap_usd FROM ranked WHERE pos BETWEEN 101 AND 200
