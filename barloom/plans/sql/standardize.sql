WITH cells AS (
    SELECT *, CASE WHEN ts < epoch(DATE '2021-06-13') THEN x END AS seen
    FROM $clean_bars UNPIVOT INCLUDE NULLS (x FOR name IN (trades, open, high, low, close, volume, vwap))
), scaled AS (
    SELECT
        asset_id, ts, if(ts < epoch(DATE '2021-06-13'), 'train', 'test') AS role, name,
        (x - avg(seen) OVER w) / if(min(seen) OVER w = max(seen) OVER w, 1, stddev_pop(seen) OVER w) AS x
    FROM cells
    WINDOW w AS (PARTITION BY name)
)
FROM scaled PIVOT (first(x) FOR name IN ('trades', 'open', 'high', 'low', 'close', 'volume', 'vwap'))
