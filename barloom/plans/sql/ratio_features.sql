SELECT
    asset_id, ts,
    high / nullif(low, 0) AS high_low_div,
    open / nullif(close, 0) AS open_close_div,
    (open - close) / nullif(high - low, 0) AS hlco_ratio
FROM $clean_bars
