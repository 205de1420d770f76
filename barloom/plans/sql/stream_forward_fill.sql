SELECT
    asset_id, ts,
    coalesce(last_value(COLUMNS('trades|open|high|low|close|volume|vwap') IGNORE NULLS) OVER arrival, 0),
    (7 - list_count([trades, open, high, low, close, volume, vwap]))::INT AS n_filled
FROM $clean_feed
WINDOW arrival AS (PARTITION BY asset_id ORDER BY batch_no, ts)
