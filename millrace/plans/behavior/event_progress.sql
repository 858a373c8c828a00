-- Each event with the end of its window and the largest event time that arrived before it.
SELECT *, time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS window_end,
       max(ts) OVER (ORDER BY arrived_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS latest_ts
FROM behavior_log
WHERE ts IS NOT NULL
