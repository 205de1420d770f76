SELECT
    ts // 600000 AS bucket, asset_a, asset_b, count(*) AS n_minutes,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM $return_pairs
WHERE asset_a < asset_b
GROUP BY ALL
