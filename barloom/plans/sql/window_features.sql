WITH unranked AS (
    SELECT
        asset_id, ts, moving_std_5, moving_std_15, moving_std_60, rsi_5, rsi_15, rsi_60,
        close / nullif(moving_average_5, 0) AS close_div_ma_5,
        close / nullif(moving_average_15, 0) AS close_div_ma_15,
        close / nullif(moving_average_60, 0) AS close_div_ma_60,
        volume / nullif(volume_moving_average_5, 0) AS volume_div_ma_5,
        volume / nullif(volume_moving_average_15, 0) AS volume_div_ma_15,
        volume / nullif(volume_moving_average_60, 0) AS volume_div_ma_60
    FROM $moving_statistics JOIN $rsi USING (asset_id, ts)
), ranks AS (
    SELECT asset_id, ts, name, (rank() OVER minute + count(*) OVER minute) / 2 AS place
    FROM unranked UNPIVOT (x FOR name IN (close_div_ma_15, volume_div_ma_15, rsi_5, rsi_15, rsi_60))
    WINDOW minute AS (PARTITION BY ts, name ORDER BY round(x, 9))
)
FROM unranked LEFT JOIN (
    FROM ranks
    PIVOT (first(place) AS rank FOR name IN ('close_div_ma_15', 'volume_div_ma_15', 'rsi_5', 'rsi_15', 'rsi_60'))
) USING (asset_id, ts)
