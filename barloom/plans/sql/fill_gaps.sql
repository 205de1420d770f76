WITH bars AS $clean_supplemental_bars, grid AS (
    SELECT asset_id, unnest(generate_series(min(ts), max(ts), 60)) AS ts FROM bars GROUP BY asset_id
)
SELECT grid.*, bars.* EXCLUDE (asset_id, ts), bars.ts AS source_ts, bars.ts <> grid.ts AS is_filled
FROM grid ASOF JOIN bars ON grid.asset_id = bars.asset_id AND grid.ts >= bars.ts
