SELECT
    asset_id, ts,
    CASE WHEN open + close IS NOT NULL THEN high - greatest(open, close) END AS upper_shadow,
    CASE WHEN open + close IS NOT NULL THEN least(open, close) - low END AS lower_shadow
FROM $clean_bars
