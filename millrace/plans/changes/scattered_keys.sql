-- The ids with changes in several partitions, and how many lie outside their main partition.
-- uses: changes/keyed_images
SELECT id, count(*) AS partitions, sum(messages)::BIGINT AS changes,
       (sum(messages) - max(messages))::BIGINT AS stray_changes
FROM (SELECT id, count(DISTINCT change_no) AS messages FROM keyed_images GROUP BY id, partition_no)
GROUP BY id
HAVING count(*) > 1
