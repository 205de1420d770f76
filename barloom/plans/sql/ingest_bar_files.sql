WITH parsed AS (
    SELECT
        try_cast(f[2] AS BIGINT) AS asset_id,
        try_cast(f[1] AS BIGINT) AS ts,
        [CASE WHEN isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END FOR field IN f[3:]] AS v
    FROM $checked_lines
    WHERE reason IS NULL
)
SELECT
    asset_id, ts, v[1] AS trades, v[2] AS open, v[3] AS high, v[4] AS low, v[5] AS close,
    v[6] AS volume, v[7] AS vwap, v[8] AS target
FROM parsed
