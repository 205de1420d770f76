SELECT run_name, asset_id, ts, count(prediction) AS n_models, avg(prediction) AS prediction
FROM $clean_forecasts
GROUP BY ALL
