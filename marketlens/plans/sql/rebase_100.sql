-- Each usd coin price rebased to 100 at its first observation.
WITH kept AS (
  SELECT * FROM price_history WHERE vs_currency = 'usd'
  QUALIFY row_number() OVER (PARTITION BY coin_id, timestamp ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC,
    price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST, data_source DESC NULLS LAST) = 1
), f AS (
  SELECT *, first_value(price) OVER (PARTITION BY coin_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0 FROM kept
)
SELECT coin_id, timestamp, CASE WHEN p0 = 0 THEN NULL ELSE price / p0 * 100 END AS rebased FROM f
