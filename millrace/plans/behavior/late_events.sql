-- The events whose window a 5-second watermark had closed when they arrived.
-- uses: behavior/event_progress
SELECT * EXCLUDE (latest_ts), latest_ts - INTERVAL 5 SECOND AS watermark_at
FROM event_progress
WHERE window_end <= watermark_at
