WITH cells AS (
    FROM $impute_mean UNPIVOT INCLUDE NULLS (x FOR name IN (trades, open, high, low, close, volume, vwap))
), scaled AS (
    SELECT * REPLACE (if(min(x) OVER w = max(x) OVER w, x - x, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS x)
    FROM cells
    WINDOW w AS (PARTITION BY asset_id, name)
)
SELECT asset_id, ts, trades, open, high, low, close, volume, vwap, target, to_timestamp(ts) AS datetime
FROM scaled PIVOT (first(x) FOR name IN ('trades', 'open', 'high', 'low', 'close', 'volume', 'vwap'))
