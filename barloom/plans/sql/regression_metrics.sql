SELECT
    run_name, fold, asset_id, count(*) AS n_scored, avg(pow(prediction - target, 2)) AS mse, sqrt(mse) AS rmse,
    CASE WHEN min(prediction) < max(prediction) AND min(target) < max(target)
        THEN corr(prediction, target)
    END AS correlation
FROM $clean_forecasts JOIN $clean_bars USING (asset_id, ts)
WHERE prediction IS NOT NULL AND target IS NOT NULL
GROUP BY run_name, fold, asset_id
