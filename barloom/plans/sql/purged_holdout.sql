WITH numbered AS (
    SELECT
        asset_id, ts,
        row_number() OVER (ORDER BY ts, asset_id) - 1 AS row_no,
        count(*) FILTER (ts < epoch(DATE '2021-06-13')) OVER () AS first_test,
        first_test - (first_test + 4) // 5 AS first_valid
    FROM $clean_bars
    WHERE target IS NOT NULL
), later AS (
    SELECT *, CASE WHEN row_no >= first_test THEN 'test' WHEN row_no >= first_valid THEN 'valid' END AS held_out
    FROM numbered
)
SELECT
    asset_id, ts, row_no,
    coalesce(held_out, if(ts >= min(ts) FILTER (held_out = 'valid') OVER () - 43201 * 60, 'purged', 'train')) AS role,
    coalesce(held_out, if(row_no >= first_valid - 43201, 'purged', 'train')) AS role_by_rows
FROM later
