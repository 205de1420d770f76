SELECT
    row_id, batch_no, asset_id, ts, trades,
    CASE WHEN isfinite(COLUMNS('open|high|low|close|volume|vwap')) THEN COLUMNS('open|high|low|close|volume|vwap') END
FROM live_feed SEMI JOIN prediction_template USING (row_id)
