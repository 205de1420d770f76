WITH bars AS (
    FROM $clean_bars SEMI JOIN asset_details USING (asset_id)
), places AS (
    SELECT ts, unnest((SELECT list(asset_id) FROM asset_details)) AS asset_id FROM (SELECT DISTINCT ts FROM bars)
)
SELECT places.ts, count(bars.ts) AS n_assets, list(close ORDER BY places.asset_id) AS closes
FROM places LEFT JOIN bars USING (asset_id, ts)
GROUP BY ALL
