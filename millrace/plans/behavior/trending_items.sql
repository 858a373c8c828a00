-- The five most viewed items of each hour that starts at a multiple of ten minutes.
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       (row_number() OVER most_viewed)::INTEGER AS rank_no, item_id, views, viewers
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTE, ts) - to_minutes(10 * age) AS window_start, item_id,
           count(*) AS views, count(DISTINCT user_id) AS viewers
    FROM (SELECT *, unnest(range(6)) AS age FROM behavior_log)
    WHERE behavior = 'view' AND item_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
WINDOW most_viewed AS (PARTITION BY window_start ORDER BY views DESC, item_id)
QUALIFY rank_no <= 5
