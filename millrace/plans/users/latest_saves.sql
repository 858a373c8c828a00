-- The last record of each user.
-- uses: users/saves
SELECT id, username, email, created_at, partition_no, msg_offset, arrived_at,
       count(*) OVER (PARTITION BY id) AS record_count
FROM saves
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC
) = 1
