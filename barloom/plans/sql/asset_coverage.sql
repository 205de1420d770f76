SELECT
    asset_id, asset_name, CASE WHEN isfinite(weight) THEN weight END AS weight,
    count(ts) AS n_rows, count(DISTINCT ts) AS n_bars,
    to_timestamp(min(ts)) AS first_time, to_timestamp(max(ts)) AS last_time
FROM asset_details FULL JOIN minute_bars USING (asset_id)
GROUP BY 1, 2, 3
