WITH centred AS (
    SELECT
        *,
        strftime(DATE '1970-01-01' + (ts // 86400)::INT, '%Y-%m') AS month,
        prediction - sum(w * prediction) OVER model / sum(w) OVER model AS dx,
        y - sum(w * y) OVER model / sum(w) OVER model AS dy
    FROM $clean_forecasts JOIN $weighted_labels USING (asset_id, ts)
    WHERE prediction IS NOT NULL
    WINDOW model AS (PARTITION BY run_name, fold, month)
)
SELECT
    run_name, fold, month, count(*) AS n_scored,
    CASE WHEN min(prediction) < max(prediction) AND min(y) < max(y)
        THEN sum(w * dx * dy) / sqrt(sum(w * dx * dx) * sum(w * dy * dy))
    END AS score
FROM centred
GROUP BY ALL
