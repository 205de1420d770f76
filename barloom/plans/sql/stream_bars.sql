SELECT *, if(ts <= max(ts) OVER earlier_batches, 'late', 'accepted') AS status
FROM $clean_feed
WINDOW earlier_batches AS (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
