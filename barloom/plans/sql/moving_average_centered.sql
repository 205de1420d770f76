SELECT asset_id, ts, if(bool_or(close IS NULL) OVER around, NULL, sum(close) OVER around / 15) AS centered_15
FROM $clean_bars
WINDOW around AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
