-- The five newest dated listings.
WITH norm AS (SELECT upper(trim(symbol)) AS symbol, coin_name, exchange,
  CASE WHEN regexp_full_match(listing_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(listing_date, '%Y-%m-%d')::DATE END AS listing_date,
  notes FROM exchange_listings),
t AS (SELECT row_number() OVER (ORDER BY symbol, listing_date ASC NULLS LAST, exchange, coin_name, notes ASC NULLS LAST) AS pos, *
      FROM norm)
SELECT row_number() OVER (ORDER BY listing_date DESC, pos) AS rank, symbol, exchange, listing_date
FROM t WHERE listing_date IS NOT NULL ORDER BY listing_date DESC, pos LIMIT 5
