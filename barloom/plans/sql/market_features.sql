WITH market AS (
    SELECT
        asset_id, ts, log_return_5, log_return_15, log_return_60,
        log_return_15 * weight AS w_log_return_15,
        coalesce(sum(log_return_15 * weight) OVER minute, 0)
            / nullif(sum(weight) OVER minute, 0) AS market_return_causal
    FROM $log_returns LEFT JOIN $asset_weights USING (asset_id)
    WINDOW minute AS (PARTITION BY ts)
), products AS (
    SELECT
        *,
        log_return_15 * market_return_causal AS raw_market_return_causal,
        market_return_causal * market_return_causal AS market_return_causal_square
    FROM market
)
SELECT
    *,
    coalesce(sum(raw_market_return_causal) OVER last_60, 0)
        / nullif(sum(market_return_causal_square) OVER last_60, 0) AS beta_causal,
    CASE WHEN log_return_15 IS NOT NULL THEN (rank() OVER minute + count(*) OVER minute) / 2 END AS close_diff1_rank
FROM products
WINDOW
    last_60 AS (PARTITION BY asset_id ORDER BY ts ROWS 59 PRECEDING),
    minute AS (PARTITION BY ts ORDER BY round(log_return_15, 9) NULLS LAST)
