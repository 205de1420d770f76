WITH extremes AS (
    SELECT column_name, min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value
    FROM (SELECT COLUMNS(*)::DOUBLE FROM minute_bars) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT *, CASE
    WHEN column_name NOT IN ('ts', 'asset_id')
        THEN if(greatest(-min_value, max_value) < 3.4028234663852886e38, 'float', 'double')
    WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
    WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
    WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
    ELSE 'bigint'
END AS narrow_type
FROM extremes
