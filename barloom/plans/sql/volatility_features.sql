WITH unranked AS (
    SELECT
        asset_id, ts, r AS log_return_1,
        CASE WHEN count(r) OVER last_5 = 5 THEN stddev_pop(r) OVER last_5 END AS realized_volatility_5,
        CASE WHEN count(r) OVER last_15 = 15 THEN stddev_pop(r) OVER last_15 END AS realized_volatility_15,
        CASE WHEN count(r) OVER last_60 = 60 THEN stddev_pop(r) OVER last_60 END AS realized_volatility_60
    FROM (SELECT asset_id, ts, log_return_1 AS r FROM $log_returns)
    WINDOW
        last_5 AS (PARTITION BY asset_id ORDER BY ts ROWS 4 PRECEDING),
        last_15 AS (PARTITION BY asset_id ORDER BY ts ROWS 14 PRECEDING),
        last_60 AS (PARTITION BY asset_id ORDER BY ts ROWS 59 PRECEDING)
)
SELECT
    *,
    CASE WHEN realized_volatility_5 IS NOT NULL THEN (rank() OVER by_5 + count(*) OVER by_5) / 2 END AS rv_5_rank,
    CASE WHEN realized_volatility_15 IS NOT NULL THEN (rank() OVER by_15 + count(*) OVER by_15) / 2 END AS rv_15_rank,
    CASE WHEN realized_volatility_60 IS NOT NULL THEN (rank() OVER by_60 + count(*) OVER by_60) / 2 END AS rv_60_rank
FROM unranked
WINDOW
    by_5 AS (PARTITION BY ts ORDER BY round(realized_volatility_5, 9) NULLS LAST),
    by_15 AS (PARTITION BY ts ORDER BY round(realized_volatility_15, 9) NULLS LAST),
    by_60 AS (PARTITION BY ts ORDER BY round(realized_volatility_60, 9) NULLS LAST)
