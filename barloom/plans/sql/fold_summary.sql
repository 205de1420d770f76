WITH bars AS (
    SELECT asset_id, ts, dense_rank() OVER (ORDER BY ts // 86400) - 1 AS day_no
    FROM $drop_missing
    WHERE ts < epoch(DATE '2021-06-13')
), layouts (layout, gap, most_train, most_valid) AS (
    VALUES (1, 50, NULL, NULL), (2, 50, 500, 200), (3, 100, 350, 200), (4, 100, 500, 100)
), folds AS (
    SELECT *, least(days // 6, most_valid) AS s, days - (5 - fold) * s AS t
    FROM (SELECT *, unnest(range(5))::INT AS fold, (SELECT max(day_no) + 1 FROM bars) AS days FROM layouts)
), assigned AS (
    SELECT layout, fold, if(day_no < t, 'train', 'valid') AS role, day_no, ts
    FROM bars JOIN folds
        ON day_no BETWEEN coalesce(t - gap - most_train, 0) AND t - gap - 1 OR day_no BETWEEN t AND t + s - 1
    WHERE t > gap
    QUALIFY role = 'train' OR row_number() OVER (PARTITION BY layout, fold, role ORDER BY ts, asset_id) > gap
)
SELECT layout, fold, role, count(*) AS n_bars, count(DISTINCT day_no) AS n_days, min(ts) AS first_ts, max(ts) AS last_ts
FROM assigned
GROUP BY ALL
