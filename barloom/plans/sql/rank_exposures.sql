WITH cells AS (
    FROM (
        FROM $clean_bars JOIN $shadow_features USING (asset_id, ts) JOIN $ratio_features USING (asset_id, ts)
    ) UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (asset_id, ts, target))))
), ranks AS (
    SELECT
        feature,
        rank() OVER by_value + count(*) OVER by_value AS x,
        rank() OVER by_label + count(*) OVER by_label AS y
    FROM cells
    WHERE v IS NOT NULL AND target IS NOT NULL
    WINDOW by_value AS (PARTITION BY feature ORDER BY v), by_label AS (PARTITION BY feature ORDER BY target)
)
SELECT feature, count(x) AS n_bars, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS exposure
FROM (SELECT DISTINCT feature FROM cells) LEFT JOIN ranks USING (feature)
GROUP BY ALL
