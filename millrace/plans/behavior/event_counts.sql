-- Equal events of the categories up to 5, counted per 10-second window.
SELECT user_id, item_id, category_id, behavior, ts,
       time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
       window_start + INTERVAL 10 SECOND AS window_end, count(*) AS cnt
FROM (SELECT * REPLACE (date_trunc('millisecond', ts) AS ts) FROM behavior_log)
WHERE category_id <= 5 AND ts IS NOT NULL
GROUP BY ALL
