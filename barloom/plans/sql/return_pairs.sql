-- The minute returns of every two assets in each minute in which both have one.
WITH returns AS (
    SELECT asset_id, ts, ln(price / lag(price) OVER (PARTITION BY asset_id ORDER BY ts)) AS r
    FROM (SELECT *, CASE WHEN close > 0 THEN close END AS price FROM $fill_gaps)
    QUALIFY r IS NOT NULL
)
SELECT ts, a.asset_id AS asset_a, b.asset_id AS asset_b, a.r AS x, b.r AS y
FROM returns a JOIN returns b USING (ts)
