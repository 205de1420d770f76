-- One row per bar of the history, with null for NaN and infinities.
SELECT DISTINCT
    asset_id, ts,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (asset_id, ts))) THEN COLUMNS(* EXCLUDE (asset_id, ts)) END
FROM minute_bars
