-- Events, distinct users and later hourly deliveries per minute and category.
SELECT date_trunc('minute', ts) AS window_start, category_id, count(*) AS cnt,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT date_trunc('hour', arrived_at)) - 1 AS corrections
FROM behavior_log
WHERE category_id <= 5 AND ts IS NOT NULL
GROUP BY ALL
