SELECT asset_id, CASE WHEN isfinite(weight) THEN weight END AS weight
FROM asset_details
