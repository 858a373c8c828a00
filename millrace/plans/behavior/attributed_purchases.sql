-- Each purchase with the buyer's views of the item in the 30 minutes before it.
-- uses: behavior/actions
SELECT b.user_id, b.item_id, b.ts AS bought_at, count(v.ts) AS views, max(v.ts) AS last_viewed_at
FROM actions b
LEFT JOIN actions v
    ON v.behavior = 'view' AND v.user_id = b.user_id AND v.item_id = b.item_id
    AND v.ts BETWEEN b.ts - INTERVAL 30 MINUTE AND b.ts
WHERE b.behavior = 'buy'
GROUP BY ALL
