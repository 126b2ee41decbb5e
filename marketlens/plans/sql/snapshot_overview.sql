-- Newest usd snapshot ordered by rank.
WITH latest AS (SELECT vs_currency, arg_max(batch_id, (fetch_datetime, batch_id)) AS batch_id FROM market_snapshot GROUP BY vs_currency),
rows AS (SELECT s.* FROM market_snapshot s JOIN latest l USING (vs_currency, batch_id) WHERE s.vs_currency = 'usd'
         QUALIFY row_number() OVER (PARTITION BY s.batch_id, s.coin_id ORDER BY s.seq) = 1)
SELECT row_number() OVER (ORDER BY market_cap_rank ASC NULLS LAST, coin_id) AS pos, coin_id, name, upper(symbol) AS symbol,
       current_price_usd, market_cap_usd, market_cap_rank, price_change_24h_pct, total_volume_usd
FROM rows
