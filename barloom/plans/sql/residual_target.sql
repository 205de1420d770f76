WITH bars AS $base_features, prices AS (
    SELECT asset_id, ts, close FROM bars WHERE close > 0
), forward AS (
    SELECT bars.asset_id, bars.ts, weight, ln(sold.close / bought.close) AS r
    FROM bars
    LEFT JOIN prices bought ON bought.asset_id = bars.asset_id AND bought.ts = bars.ts + 60
    LEFT JOIN prices sold ON sold.asset_id = bars.asset_id AND sold.ts = bars.ts + 960
), market AS (
    SELECT *, coalesce(sum(weight * r) OVER minute, 0) / nullif(sum(weight) OVER minute, 0) AS m
    FROM forward
    WINDOW minute AS (PARTITION BY ts)
)
SELECT
    asset_id, ts, r AS forward_return, m AS market_return,
    coalesce(sum(m * r) OVER recent, 0) / nullif(sum(m * m) OVER recent, 0) AS beta,
    r - beta * m AS residual
FROM market
WINDOW recent AS (PARTITION BY asset_id ORDER BY ts RANGE 3749 * 60 PRECEDING)
