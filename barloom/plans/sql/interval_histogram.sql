WITH steps AS (
    SELECT gap_seconds_prev::DOUBLE AS step FROM $custom_feature_set WHERE gap_seconds_prev < 360
), extent AS (
    SELECT if(min(step) = max(step), 0.5, 0) AS margin, min(step) - margin AS low, max(step) + margin AS high
    FROM steps
    HAVING count(*) > 0
), bins AS (
    SELECT bin, low + (high - low) * bin / 10 AS lower_edge, low + (high - low) * (bin + 1) / 10 AS upper_edge
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM extent)
)
SELECT bin, lower_edge, upper_edge, count(step) AS n_steps
FROM bins LEFT JOIN steps ON step >= lower_edge AND (step < upper_edge OR bin = 9)
GROUP BY ALL
