WITH centred AS (
    SELECT
        *,
        prediction - sum(w * prediction) OVER run / sum(w) OVER run AS dx,
        y - sum(w * y) OVER run / sum(w) OVER run AS dy
    FROM $fold_ensemble JOIN $weighted_labels USING (asset_id, ts)
    WHERE prediction IS NOT NULL
    WINDOW run AS (PARTITION BY run_name)
)
SELECT
    run_name, count(y) AS n_scored,
    CASE WHEN min(prediction) < max(prediction) AND min(y) < max(y)
        THEN sum(w * dx * dy) / sqrt(sum(w * dx * dx) * sum(w * dy * dy))
    END AS score,
    (row_number() OVER (ORDER BY round(score, 9) DESC NULLS LAST, run_name))::INT AS place
FROM (SELECT DISTINCT run_name FROM forecasts) LEFT JOIN centred USING (run_name)
GROUP BY run_name
