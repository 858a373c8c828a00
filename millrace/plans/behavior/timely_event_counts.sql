-- The same counts without the events whose window the earlier hourly deliveries had closed.
WITH events AS (
    SELECT * REPLACE (date_trunc('millisecond', ts) AS ts),
           date_trunc('hour', arrived_at) AS delivery
    FROM behavior_log
), watermarks AS (
    SELECT delivery, max(max(ts)) OVER earlier - INTERVAL 5 SECOND AS watermark
    FROM events
    GROUP BY delivery
    WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT user_id, item_id, category_id, behavior, ts,
       time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
       window_start + INTERVAL 10 SECOND AS window_end, count(*) AS cnt
FROM events JOIN watermarks USING (delivery)
WHERE category_id <= 5 AND ts IS NOT NULL AND coalesce(window_end > watermark, true)
GROUP BY ALL
