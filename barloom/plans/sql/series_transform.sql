SELECT asset_id, ts, close, median(close) OVER (PARTITION BY asset_id ORDER BY ts ROWS 59 PRECEDING) AS median_close_60
FROM $clean_bars
