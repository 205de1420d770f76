SELECT * EXCLUDE (weight), to_timestamp(ts) AS datetime, weight
FROM $clean_bars LEFT JOIN $asset_weights USING (asset_id)
