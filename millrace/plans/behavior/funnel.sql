-- The journeys per category that were viewed, then carted, then bought.
WITH viewed AS (
    SELECT *, min(ts) FILTER (behavior = 'view') OVER (PARTITION BY user_id, item_id, category_id)
        AS viewed_at
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
), journeys AS (
    SELECT category_id, min(ts) FILTER (behavior = 'cart' AND ts >= viewed_at) AS carted_at,
           max(ts) FILTER (behavior = 'buy') AS bought_at
    FROM viewed
    WHERE viewed_at IS NOT NULL
    GROUP BY user_id, item_id, category_id
)
SELECT category_id, count(*) AS viewed, count(carted_at) AS carted,
       count(*) FILTER (bought_at >= carted_at) AS bought
FROM journeys
GROUP BY category_id
