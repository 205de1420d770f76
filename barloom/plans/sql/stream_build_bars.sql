SELECT
    asset_id,
    epoch_us(traded_at) // 60000000 * 60 AS ts,
    count(*) AS trades,
    first(price ORDER BY traded_at, trade_id) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY traded_at, trade_id) AS close,
    sum(quantity) AS volume,
    sum(price * quantity) / sum(quantity) AS vwap,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM trade_ticks)
WHERE isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
GROUP BY 1, 2
