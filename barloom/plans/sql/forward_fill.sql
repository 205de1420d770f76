SELECT asset_id, ts, coalesce(last_value(COLUMNS(* EXCLUDE (asset_id, ts, target)) IGNORE NULLS) OVER series, 0), target
FROM $clean_bars
WINDOW series AS (PARTITION BY asset_id ORDER BY ts)
