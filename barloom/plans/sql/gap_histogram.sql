SELECT
    asset_id,
    (row_number() OVER (PARTITION BY asset_id ORDER BY count(*) DESC, gap_seconds_prev))::INT AS place,
    gap_seconds_prev AS step_seconds,
    count(*) AS n_steps
FROM $custom_feature_set
WHERE gap_seconds_prev IS NOT NULL
GROUP BY asset_id, gap_seconds_prev
QUALIFY place <= 5
