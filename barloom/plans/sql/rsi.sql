WITH RECURSIVE closes AS MATERIALIZED $numbered_closes, walk AS (
    SELECT asset_id, n, max(k) AS k, max(ts) AS ts, avg(gain) AS g, avg(loss) AS l
    FROM (SELECT *, unnest([5, 15, 60]) AS n FROM closes)
    WHERE k BETWEEN 1 AND n
    GROUP BY asset_id, n
    HAVING count(*) = n
    UNION ALL
    SELECT c.asset_id, n, c.k, c.ts, (g * (n - 1) + gain) / n, (l * (n - 1) + loss) / n
    FROM walk JOIN closes c ON c.asset_id = walk.asset_id AND c.k = walk.k + 1
), strength AS (
    SELECT asset_id, ts, n, if(g + l = 0, 0, 100 * g / (g + l)) AS rsi FROM walk
)
SELECT
    asset_id, ts,
    max(rsi) FILTER (n = 5) AS rsi_5,
    max(rsi) FILTER (n = 15) AS rsi_15,
    max(rsi) FILTER (n = 60) AS rsi_60
FROM $clean_bars LEFT JOIN strength USING (asset_id, ts)
GROUP BY ALL
