SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY ts DESC) AS rows_from_end
FROM $clean_bars
QUALIFY rows_from_end <= 43200
