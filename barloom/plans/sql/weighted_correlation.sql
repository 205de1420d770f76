WITH centred AS (
    SELECT
        *,
        prediction - sum(w * prediction) OVER model / sum(w) OVER model AS dx,
        y - sum(w * y) OVER model / sum(w) OVER model AS dy
    FROM $clean_forecasts JOIN $weighted_labels USING (asset_id, ts)
    WHERE prediction IS NOT NULL
    WINDOW model AS (PARTITION BY run_name, fold)
)
SELECT
    run_name, fold, n_forecasts, count(y) AS n_scored,
    CASE WHEN min(prediction) < max(prediction) AND min(y) < max(y)
        THEN sum(w * dx * dy) / sqrt(sum(w * dx * dx) * sum(w * dy * dy))
    END AS score
FROM (SELECT run_name, fold, count(*) AS n_forecasts FROM $clean_forecasts GROUP BY ALL)
LEFT JOIN centred USING (run_name, fold)
GROUP BY ALL
