SELECT asset_id, ts, (dense_rank() OVER (ORDER BY ts // 86400) - 1)::INT AS day_no
FROM $clean_bars
