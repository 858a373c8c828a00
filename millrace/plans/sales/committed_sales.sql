-- The orders and lines that lone changes and complete transactions leave, in log order.
-- uses: sales/sales_images
SELECT source_table, id, member_id, status, order_id, item_id, quantity, amount_cents, txn_id,
       if(txn_id IS NULL, arrived_at, completed_at) AS completed_at
FROM sales_images
WHERE txn_id IS NULL OR (is_entry AND sales_images.completed_at IS NOT NULL)
QUALIFY log_rank = max(log_rank) OVER (PARTITION BY source_table, id) AND is_write
