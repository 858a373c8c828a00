-- Each message with the size and completion time of its transaction, and whether it is an entry.
-- uses: sales/sales_messages
WITH sized AS (
    SELECT *,
           arg_min(event_count, arrival_no) FILTER (marker = 'END' AND event_count >= 0) OVER txn
               AS size,
           min(arrived_at) FILTER (marker = 'END' AND event_count >= 0) OVER txn AS ended_at,
           min(arrival_no) OVER (PARTITION BY txn_id, is_change, total_order) AS first_no
    FROM sales_messages
    WINDOW txn AS (PARTITION BY txn_id)
), flagged AS (
    SELECT *, coalesce(
        is_change AND txn_id IS NOT NULL AND arrival_no = first_no
        AND total_order BETWEEN 1 AND coalesce(size, total_order), false
    ) AS is_entry
    FROM sized
)
SELECT *, CASE WHEN count(*) FILTER (is_entry) OVER txn = size
               THEN greatest(ended_at, max(arrived_at) FILTER (is_entry) OVER txn)
          END AS completed_at
FROM flagged
WINDOW txn AS (PARTITION BY txn_id)
