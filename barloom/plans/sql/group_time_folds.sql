WITH candidates AS (
    SELECT *, unnest(range(5))::INT AS fold FROM (SELECT *, max(day_no) OVER () + 1 AS days FROM $day_groups)
)
SELECT fold, asset_id, ts, day_no, if(day_no < days - (5 - fold) * (days // 6), 'train', 'valid') AS role
FROM candidates
WHERE day_no < days - (4 - fold) * (days // 6)
