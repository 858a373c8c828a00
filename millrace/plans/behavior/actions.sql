-- The distinct events that name a user, an item and a time.
SELECT DISTINCT user_id, item_id, behavior, ts
FROM behavior_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
