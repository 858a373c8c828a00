-- Per transaction: whether and when it arrived whole, and the first change that it lacks.
-- uses: sales/transaction_entries
WITH gathered AS (
    SELECT txn_id, max(size) AS size, max(completed_at) AS completed_at,
           count(*) FILTER (marker = 'BEGIN') > 0 AS has_begin, min(arrived_at) AS first_arrived_at,
           coalesce(list(total_order) FILTER (is_entry), []) AS received
    FROM transaction_entries
    WHERE txn_id IS NOT NULL
    GROUP BY txn_id
)
SELECT txn_id,
       CASE WHEN size IS NULL THEN 'no_end' WHEN completed_at IS NULL THEN 'missing_changes'
            ELSE 'complete' END AS outcome,
       has_begin, size AS expected_changes, len(received) AS received_changes,
       CASE WHEN outcome = 'missing_changes'
            THEN list_min([n FOR n IN range(1, len(received) + 2) IF NOT list_has(received, n)])
       END AS first_missing,
       first_arrived_at, completed_at
FROM gathered
