-- The carts that expired, 30 minutes on, without a purchase.
-- uses: behavior/actions
SELECT user_id, item_id, ts AS carted_at, ts + INTERVAL 30 MINUTE AS expired_at
FROM actions c
WHERE behavior = 'cart' AND expired_at < (SELECT max(ts) FROM behavior_log) AND NOT EXISTS (
    FROM actions b
    WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
        AND b.ts BETWEEN c.ts AND c.ts + INTERVAL 30 MINUTE
)
