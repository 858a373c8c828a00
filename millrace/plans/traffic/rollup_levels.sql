-- Records, distinct users and the busiest minute per hour, per day and overall.
-- uses: traffic/activity
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY date_trunc('minute', arrived_at)) AS minute_records
    FROM activity
)
SELECT grain,
       CASE grain WHEN 'hour' THEN date_trunc('hour', arrived_at)
                  WHEN 'day' THEN arrived_at::DATE::TIMESTAMP END AS period_start,
       count(*) AS record_count, count(DISTINCT username) AS unique_users,
       max(minute_records) AS peak_minute_records
FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM counted)
GROUP BY ALL
