SELECT * FROM $clean_bars WHERE COLUMNS(*) IS NOT NULL
