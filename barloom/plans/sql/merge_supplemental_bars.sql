WITH history AS $clean_bars, delivery AS $clean_supplemental_bars
SELECT *, 'kept' AS outcome FROM history ANTI JOIN delivery USING (asset_id, ts)
UNION ALL
SELECT *, 'inserted' FROM delivery ANTI JOIN history USING (asset_id, ts)
UNION ALL
SELECT *, 'unchanged' FROM (FROM delivery INTERSECT FROM history)
UNION ALL
SELECT *, 'updated' FROM (FROM delivery EXCEPT FROM history) SEMI JOIN history USING (asset_id, ts)
