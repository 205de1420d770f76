SELECT
    asset_id, ts,
    coalesce(COLUMNS(* EXCLUDE (asset_id, ts, target)), avg(COLUMNS(* EXCLUDE (asset_id, ts, target))) OVER ()),
    target
FROM $clean_bars
