SELECT
    asset_id, ts,
    CASE WHEN count(close) OVER last_5 = count(*) OVER last_5 THEN sum(close) OVER last_5 / 5 END AS padded_5,
    CASE WHEN count(close) OVER last_15 = count(*) OVER last_15 THEN sum(close) OVER last_15 / 15 END AS padded_15,
    CASE WHEN count(close) OVER last_60 = count(*) OVER last_60 THEN sum(close) OVER last_60 / 60 END AS padded_60,
    CASE WHEN count(close) OVER last_5 = 5 THEN avg(close) OVER last_5 END AS strict_5,
    CASE WHEN count(close) OVER last_15 = 15 THEN avg(close) OVER last_15 END AS strict_15,
    CASE WHEN count(close) OVER last_60 = 60 THEN avg(close) OVER last_60 END AS strict_60,
    avg(close) OVER last_5 AS partial_5,
    avg(close) OVER last_15 AS partial_15,
    avg(close) OVER last_60 AS partial_60
FROM $clean_bars
WINDOW
    last_5 AS (PARTITION BY asset_id ORDER BY ts ROWS 4 PRECEDING),
    last_15 AS (PARTITION BY asset_id ORDER BY ts ROWS 14 PRECEDING),
    last_60 AS (PARTITION BY asset_id ORDER BY ts ROWS 59 PRECEDING)
