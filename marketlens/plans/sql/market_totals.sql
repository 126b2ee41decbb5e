-- Per snapshot totals over coins with a market cap.
WITH capped AS (SELECT * FROM market_snapshot WHERE market_cap_usd IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY batch_id, coin_id ORDER BY seq) = 1),
agg AS (SELECT batch_id, count(*) AS n_coins, sum(market_cap_usd) AS total_cap, sum(total_volume_usd) AS total_volume,
               avg(price_change_24h_pct) AS mean_change_24h, count(*) FILTER (WHERE price_change_24h_pct > 0) AS n_up
        FROM capped GROUP BY batch_id),
batches AS (SELECT batch_id, max(vs_currency) AS vs_currency FROM market_snapshot GROUP BY batch_id)
SELECT b.batch_id, b.vs_currency, coalesce(a.n_coins, 0) AS n_coins, a.total_cap, a.total_volume, a.mean_change_24h,
       coalesce(a.n_up, 0) AS n_up
FROM batches b LEFT JOIN agg a USING (batch_id)
