-- The running records and distinct users of each day, per minute.
-- uses: traffic/activity
SELECT window_start,
       (sum(count(*)) OVER so_far)::BIGINT AS day_records,
       (sum(count(*) FILTER (is_new)) OVER so_far)::BIGINT AS day_users,
       count(*) FILTER (is_new) AS new_users
FROM (
    SELECT date_trunc('minute', arrived_at) AS window_start,
           username IS NOT NULL AND row_number() OVER visits = 1 AS is_new
    FROM activity
    WINDOW visits AS (PARTITION BY arrived_at::DATE, username ORDER BY arrived_at)
)
GROUP BY window_start
WINDOW so_far AS (PARTITION BY window_start::DATE ORDER BY window_start)
