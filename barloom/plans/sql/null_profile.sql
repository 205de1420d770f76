SELECT
    column_name,
    count(*) - count(x) AS n_null,
    count(*) FILTER (isnan(x)) AS n_nan,
    count(*) FILTER (isinf(x)) AS n_infinite,
    n_null + n_nan + n_infinite AS n_missing,
    count(*) AS n_bars,
    (SELECT count(*) FROM $drop_missing) AS n_complete
FROM (SELECT DISTINCT * FROM minute_bars)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (asset_id, ts))))
GROUP BY column_name
