SELECT
    asset_id, ts,
    ln(price / lag(price, 1) OVER series) AS log_return_1,
    ln(price / lag(price, 5) OVER series) AS log_return_5,
    ln(price / lag(price, 15) OVER series) AS log_return_15,
    ln(price / lag(price, 60) OVER series) AS log_return_60
FROM (SELECT *, CASE WHEN close > 0 THEN close END AS price FROM $clean_bars)
WINDOW series AS (PARTITION BY asset_id ORDER BY ts)
