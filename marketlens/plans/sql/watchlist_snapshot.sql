-- Newest snapshot row of every coin with price history, per currency.
SELECT coin_id, vs_currency, batch_id, current_price_usd, market_cap_usd
FROM market_snapshot WHERE coin_id IN (SELECT DISTINCT coin_id FROM price_history)
QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency ORDER BY fetch_datetime DESC, batch_id DESC, seq) = 1
