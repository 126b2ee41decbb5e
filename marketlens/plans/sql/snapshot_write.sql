-- Coin count and sorted coin list of every snapshot.
SELECT batch_id, count(DISTINCT coin_id) AS num_coins, list_sort(list(DISTINCT coin_id)) AS coins FROM market_snapshot GROUP BY batch_id
