SELECT
    asset_id, ts,
    coalesce(ln(price / lag(price, 5) OVER series), 0) AS vwap_return_5,
    coalesce(abs(ln(price / lag(price, 1) OVER series)), 0) AS abs_vwap_return_1,
    if(open + close + high IS NULL, 0, high - greatest(open, close)) AS upper_shadow,
    if(open + close + low IS NULL, 0, least(open, close) - low) AS lower_shadow,
    coalesce(target, 0) AS target
FROM (SELECT *, CASE WHEN vwap > 0 THEN vwap END AS price FROM $fill_gaps)
WINDOW series AS (PARTITION BY asset_id ORDER BY ts)
