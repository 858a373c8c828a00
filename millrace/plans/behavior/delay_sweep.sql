-- The events and windows that each watermark delay would harm.
-- uses: behavior/event_progress
SELECT delay_seconds, (SELECT count(*) FROM event_progress) AS total_rows,
       count(window_end) AS dropped_rows, count(DISTINCT window_end) AS affected_windows,
       dropped_rows / (SELECT greatest(count(*), 1) FROM event_progress) AS dropped_share
FROM (VALUES (0), (5), (30), (60), (300), (3600)) delays (delay_seconds)
LEFT JOIN event_progress ON latest_ts - window_end >= to_seconds(delay_seconds)
GROUP BY delay_seconds
