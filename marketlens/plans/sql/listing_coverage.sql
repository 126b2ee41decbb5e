-- Row count, distinct symbols and sorted exchanges.
SELECT count(*) AS n_rows, count(DISTINCT upper(trim(symbol))) AS n_coins, coalesce(list_sort(list(DISTINCT exchange)), []::VARCHAR[]) AS exchanges
FROM exchange_listings
