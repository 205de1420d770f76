SELECT
    asset_id, ts,
    list_avg([open, high, low, close]) AS mean_price,
    list_median([open, high, low, close]) AS median_price
FROM $clean_bars
