SELECT * EXCLUDE (price), ln(price / lag(price) OVER (PARTITION BY asset_id ORDER BY ts)) AS log_return
FROM (SELECT *, CASE WHEN close > 0 THEN close END AS price FROM $clean_bars)
WHERE ts BETWEEN epoch(DATE '2021-06-01') AND epoch(DATE '2021-07-01')
    AND asset_id IN (SELECT asset_id FROM asset_details WHERE isfinite(weight) ORDER BY weight DESC, asset_id LIMIT 2)
