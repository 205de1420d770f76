WITH appended AS (
    SELECT 'history' AS origin, * FROM minute_bars WHERE ts < epoch(DATE '2021-06-13')
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * EXCLUDE (batch_no) FROM live_feed
)
SELECT
    origin, row_id, asset_id, ts,
    CASE
        WHEN isfinite(COLUMNS(* EXCLUDE (origin, row_id, asset_id, ts)))
        THEN COLUMNS(* EXCLUDE (origin, row_id, asset_id, ts))
    END
FROM appended
