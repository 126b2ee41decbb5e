-- One price row per coin, currency and instant, latest arrival winning.
SELECT coin_id, vs_currency, timestamp, price, market_cap, total_volume, batch_id, fetch_datetime, seq, data_source
FROM price_history QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, timestamp
  ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC,
    price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST, data_source DESC NULLS LAST) = 1
