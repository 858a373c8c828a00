-- Records and distinct users per minute, without the open minute at a stop and the downtime.
-- uses: traffic/activity
SELECT date_trunc('minute', arrived_at) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS record_count, count(DISTINCT username) AS unique_users
FROM activity
WHERE arrived_at < '2024-02-29 21:10:00' OR arrived_at >= '2024-02-29 21:25:30'
GROUP BY 1
