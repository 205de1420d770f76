WITH listed AS (
    SELECT list(asset_id) AS ids FROM asset_details SEMI JOIN supplemental_bars USING (asset_id)
), cells AS (
    SELECT asset_a, unnest(ids) AS asset_b FROM (SELECT unnest(ids) AS asset_a, ids FROM listed)
)
SELECT
    asset_a, asset_b, count(x) AS n_minutes,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM cells LEFT JOIN $return_pairs USING (asset_a, asset_b)
GROUP BY ALL
