-- The bars that have a close, numbered from 0 within their asset, with the change from the one before.
SELECT
    asset_id, ts, close,
    row_number() OVER series - 1 AS k,
    greatest(close - lag(close) OVER series, 0) AS gain,
    greatest(lag(close) OVER series - close, 0) AS loss
FROM $clean_bars
WHERE close IS NOT NULL
WINDOW series AS (PARTITION BY asset_id ORDER BY ts)
