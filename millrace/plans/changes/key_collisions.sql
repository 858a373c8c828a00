-- The ids that several source tables write.
-- uses: changes/keyed_images
SELECT id, count(DISTINCT (source_db, source_table)) AS sources,
       count(DISTINCT change_no) AS changes, arg_max(source_db, image_rank) AS last_source_db,
       arg_max(source_table, image_rank) AS last_source_table,
       arg_max(is_write, image_rank) AS is_live
FROM keyed_images
WHERE source_db IS NOT NULL AND source_table IS NOT NULL
GROUP BY id
HAVING sources > 1
