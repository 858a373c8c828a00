-- Records and distinct users per minute.
-- uses: traffic/activity
SELECT date_trunc('minute', arrived_at) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS record_count, count(DISTINCT username) AS unique_users
FROM activity
GROUP BY 1
