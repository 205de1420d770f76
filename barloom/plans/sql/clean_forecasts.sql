SELECT DISTINCT run_name, fold, asset_id, ts, CASE WHEN isfinite(prediction) THEN prediction END AS prediction
FROM forecasts
