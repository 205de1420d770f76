SELECT
    asset_id, ts,
    moving_average_5 + 2 * moving_std_5 AS band_high_5,
    moving_average_15 + 2 * moving_std_15 AS band_high_15,
    moving_average_60 + 2 * moving_std_60 AS band_high_60,
    moving_average_5 - 2 * moving_std_5 AS band_low_5,
    moving_average_15 - 2 * moving_std_15 AS band_low_15,
    moving_average_60 - 2 * moving_std_60 AS band_low_60
FROM $moving_statistics
