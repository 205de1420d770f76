-- The moving deviation of the close, and the padded averages of close and volume.
SELECT
    asset_id, ts, close, volume,
    stddev_samp(close) OVER last_5 * sign(max(close) OVER last_5 - min(close) OVER last_5) AS moving_std_5,
    stddev_samp(close) OVER last_15 * sign(max(close) OVER last_15 - min(close) OVER last_15) AS moving_std_15,
    stddev_samp(close) OVER last_60 * sign(max(close) OVER last_60 - min(close) OVER last_60) AS moving_std_60,
    if(bool_or(close IS NULL) OVER last_5, NULL, sum(close) OVER last_5 / 5) AS moving_average_5,
    if(bool_or(close IS NULL) OVER last_15, NULL, sum(close) OVER last_15 / 15) AS moving_average_15,
    if(bool_or(close IS NULL) OVER last_60, NULL, sum(close) OVER last_60 / 60) AS moving_average_60,
    if(bool_or(volume IS NULL) OVER last_5, NULL, sum(volume) OVER last_5 / 5) AS volume_moving_average_5,
    if(bool_or(volume IS NULL) OVER last_15, NULL, sum(volume) OVER last_15 / 15) AS volume_moving_average_15,
    if(bool_or(volume IS NULL) OVER last_60, NULL, sum(volume) OVER last_60 / 60) AS volume_moving_average_60
FROM $clean_bars
WINDOW
    last_5 AS (PARTITION BY asset_id ORDER BY ts ROWS 4 PRECEDING),
    last_15 AS (PARTITION BY asset_id ORDER BY ts ROWS 14 PRECEDING),
    last_60 AS (PARTITION BY asset_id ORDER BY ts ROWS 59 PRECEDING)
