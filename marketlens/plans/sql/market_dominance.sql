-- Each coin's share of its snapshot's total cap.
WITH capped AS (SELECT * FROM market_snapshot WHERE market_cap_usd IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY batch_id, coin_id ORDER BY seq) = 1)
SELECT batch_id, coin_id,
       CASE WHEN sum(market_cap_usd) OVER (PARTITION BY batch_id) = 0 THEN NULL
            ELSE market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY batch_id) * 100 END AS dominance_pct
FROM capped
