SELECT
    asset_id, ts,
    avg(close) OVER last_5 AS close_mean,
    avg(volume) OVER last_5 AS volume_mean,
    (count(*) OVER last_5)::INT AS n_rows
FROM $stream_forward_fill JOIN (SELECT asset_id, ts, batch_no FROM $clean_feed) USING (asset_id, ts)
WINDOW last_5 AS (PARTITION BY asset_id ORDER BY batch_no, ts ROWS 4 PRECEDING)
