-- One row per bar of the live feed, with null for NaN and infinities.
SELECT DISTINCT
    asset_id, ts, row_id, batch_no, trades::DOUBLE AS trades,
    CASE WHEN isfinite(COLUMNS('open|high|low|close|volume|vwap')) THEN COLUMNS('open|high|low|close|volume|vwap') END
FROM live_feed
