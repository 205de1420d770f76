SELECT
    asset_id,
    DATE '1970-01-01' + (ts // 86400)::INT AS day,
    if(ts < epoch(DATE '2021-06-13'), 'train', 'test') AS period,
    count(*) AS n_bars,
    count(*) - count(target) AS n_missing,
    n_missing / n_bars AS missing_share
FROM $clean_bars
GROUP BY 1, 2, 3
