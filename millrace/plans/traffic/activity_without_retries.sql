-- The activity records whose id did not come within the hour before.
-- uses: traffic/activity
SELECT partition_no, msg_offset, arrived_at, id, username
FROM activity
WINDOW copies AS (PARTITION BY id ORDER BY arrived_at, partition_no, msg_offset)
QUALIFY id IS NULL OR coalesce(arrived_at - lag(arrived_at) OVER copies > INTERVAL 1 HOUR, true)
