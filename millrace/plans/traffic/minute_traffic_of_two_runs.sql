-- Records and distinct users per minute around a redeployment at midnight, and their run.
-- uses: traffic/activity
SELECT date_trunc('minute', arrived_at) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS record_count, count(DISTINCT username) AS unique_users,
       if(window_start < '2024-03-01', 1, 2) AS run_no
FROM activity
WHERE arrived_at < '2024-03-01' OR arrived_at >= '2024-03-01 00:00:40'
GROUP BY 1
