WITH answers AS (
    SELECT run_name, row_id, last(prediction ORDER BY ts, asset_id) AS answer
    FROM $fold_ensemble JOIN $clean_feed USING (asset_id, ts)
    WHERE prediction IS NOT NULL
    GROUP BY ALL
), blanks AS (
    SELECT *, unnest((SELECT list(DISTINCT run_name) FROM forecasts)) AS run_name FROM prediction_template
)
SELECT
    run_name, row_id, answer IS NOT NULL AS filled,
    coalesce(answer, CASE WHEN isfinite(target) THEN target END) AS target
FROM blanks LEFT JOIN answers USING (run_name, row_id)
