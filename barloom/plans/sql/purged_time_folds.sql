WITH bars AS (
    SELECT asset_id, ts, (dense_rank() OVER (ORDER BY ts // 86400) - 1)::INT AS day_no
    FROM $clean_bars
    WHERE target IS NOT NULL AND ts < epoch(DATE '2021-06-13')
), candidates AS (
    SELECT *, days // 6 AS s, days - (5 - fold) * s AS t
    FROM (SELECT *, unnest(range(5))::INT AS fold, (SELECT max(day_no) + 1 FROM bars) AS days FROM bars)
)
SELECT fold, asset_id, ts, day_no, if(day_no < t, 'train', 'valid') AS role
FROM candidates
WHERE t > 50 AND (day_no < t - 50 OR day_no BETWEEN t AND t + s - 1)
QUALIFY role = 'train' OR row_number() OVER (PARTITION BY fold, role ORDER BY ts, asset_id) > 50
