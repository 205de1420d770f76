SELECT * EXCLUDE (target, datetime), target
FROM $base_features
JOIN $shadow_features USING (asset_id, ts)
JOIN $ratio_features USING (asset_id, ts)
JOIN $window_features USING (asset_id, ts)
JOIN $market_features USING (asset_id, ts)
JOIN $volatility_features USING (asset_id, ts)
JOIN (SELECT asset_id, ts, COLUMNS('moving_average') FROM $moving_statistics) USING (asset_id, ts)
