SELECT asset_id, ts, open, lag(ts) OVER series AS previous_ts
FROM $clean_bars
WINDOW series AS (PARTITION BY asset_id ORDER BY ts)
QUALIFY open = lag(close) OVER series
