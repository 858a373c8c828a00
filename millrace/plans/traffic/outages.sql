-- The runs of minutes without a record.
-- uses: traffic/minute_traffic
SELECT lag(window_end) OVER in_order AS gap_start, window_start AS gap_end,
       date_diff('minute', gap_start, gap_end) AS silent_minutes,
       lag(record_count) OVER in_order AS records_before, record_count AS records_after
FROM minute_traffic
WINDOW in_order AS (ORDER BY window_start)
QUALIFY silent_minutes > 0
