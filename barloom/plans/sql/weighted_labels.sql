-- The bars that can be scored: those with a label and a positive weight.
SELECT asset_id, ts, target AS y, weight AS w
FROM $base_features
WHERE target IS NOT NULL AND weight > 0
