-- Each shop event with its member's row at that time.
-- uses: changes/keyed_images
WITH members AS (
    FROM keyed_images WHERE source_table = 'members'
    QUALIFY row_number() OVER (PARTITION BY id, arrived_at ORDER BY image_rank DESC) = 1
)
SELECT user_id, item_id, category_id, behavior, ts, live_row IS NOT NULL AS member_found,
       live_row.name, live_row.email
FROM behavior_log e ASOF LEFT JOIN members m ON e.user_id = m.id AND e.ts >= m.arrived_at
