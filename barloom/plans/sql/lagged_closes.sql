SELECT asset_id, ts, close, lag(close, 1) OVER series AS close_lag_1, lag(close, 15) OVER series AS close_lag_15
FROM $clean_bars
WINDOW series AS (PARTITION BY asset_id ORDER BY ts)
