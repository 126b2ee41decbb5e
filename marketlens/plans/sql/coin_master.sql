-- All coins with their listings and price span.
WITH ids AS (SELECT coin_id FROM price_history UNION SELECT coin_id FROM market_snapshot),
n AS (SELECT coin_id, symbol, name FROM market_snapshot QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1),
l AS (SELECT n.coin_id, list_sort(list_distinct(list(exchange))) AS exchanges,
             min(CASE WHEN regexp_full_match(listing_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(listing_date, '%Y-%m-%d') AS DATE) END) AS first_listing
  FROM n JOIN exchange_listings e ON lower(regexp_replace(n.symbol, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(e.symbol, '^\s+|\s+$', '', 'g'))
   AND lower(regexp_replace(n.name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(e.coin_name, '^\s+|\s+$', '', 'g')) GROUP BY ALL),
p AS (SELECT coin_id, min(timestamp) AS first_price_at, max(timestamp) AS last_price_at FROM price_history WHERE price IS NOT NULL GROUP BY ALL)
SELECT coin_id, symbol, name, coalesce(exchanges, []) AS exchanges, first_listing, first_price_at, last_price_at
FROM ids LEFT JOIN n USING (coin_id) LEFT JOIN l USING (coin_id) LEFT JOIN p USING (coin_id)
