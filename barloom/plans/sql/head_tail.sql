WITH numbered AS (
    SELECT row_number() OVER (ORDER BY ts, asset_id) - 1 AS row_no, * FROM $clean_bars
)
(SELECT 'head' AS side, * FROM numbered ORDER BY row_no LIMIT 5)
UNION ALL
(SELECT 'tail', * FROM numbered ORDER BY row_no DESC LIMIT 5)
