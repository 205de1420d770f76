WITH peaks AS (
    SELECT asset_id, ts, close, max(close) OVER series AS peak, row_number() OVER series AS row_no
    FROM $clean_bars WHERE close > 0
    WINDOW series AS (PARTITION BY asset_id ORDER BY ts)
),
falls AS (
    SELECT asset_id, ts, peak, 1 - close / peak AS drawdown,
           row_no - max(row_no) FILTER (close = peak) OVER (PARTITION BY asset_id ORDER BY ts) AS bars_since_peak
    FROM peaks
)
SELECT asset_id, ts, peak, drawdown, bars_since_peak FROM $clean_bars LEFT JOIN falls USING (asset_id, ts)
