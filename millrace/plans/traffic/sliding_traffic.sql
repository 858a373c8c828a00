-- Records and distinct users of five minutes, for every starting minute.
-- uses: traffic/activity
SELECT date_trunc('minute', arrived_at) - to_minutes(age) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS record_count, count(DISTINCT username) AS unique_users
FROM (SELECT *, unnest(range(5)) AS age FROM activity)
GROUP BY 1
