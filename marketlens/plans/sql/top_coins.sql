-- Ten largest capped coins of the newest snapshot of each currency.
WITH latest AS (SELECT vs_currency, arg_max(batch_id, (fetch_datetime, batch_id)) AS batch_id FROM market_snapshot GROUP BY vs_currency),
rows AS (SELECT s.* FROM market_snapshot s JOIN latest l USING (vs_currency, batch_id) WHERE s.market_cap_usd IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY s.batch_id, s.coin_id ORDER BY s.seq) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY vs_currency ORDER BY market_cap_usd DESC, coin_id) AS pos FROM rows)
SELECT vs_currency, pos, coin_id, market_cap_usd, current_price_usd FROM ranked WHERE pos <= 10
