-- The live lines of live orders, with their members where those are live.
-- uses: sales/sales_images
-- uses: changes/keyed_images
WITH sales AS (
    FROM sales_images
    QUALIFY log_rank = max(log_rank) OVER (PARTITION BY source_table, id) AND is_write
), members AS (
    FROM keyed_images WHERE source_table = 'members'
    QUALIFY image_rank = max(image_rank) OVER (PARTITION BY id) AND is_write
)
SELECT l.id AS line_id, l.order_id, l.item_id, l.quantity, l.amount_cents, o.member_id, o.status,
       m.id IS NOT NULL AS member_found, m.name AS member_name, m.email AS member_email
FROM sales l
JOIN sales o ON o.source_table = 'orders' AND o.id = l.order_id
LEFT JOIN members m ON m.id = o.member_id
