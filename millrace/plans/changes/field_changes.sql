-- The fields that differ between the two images of each update.
-- uses: changes/images
FROM (
    SELECT a.partition_no, a.msg_offset,
           unnest(['id', 'name', 'email', 'created_at']) AS field_name, a.id,
           unnest([b.id::VARCHAR, b.name, b.email, b.created_at]) AS old_value,
           unnest([a.id::VARCHAR, a.name, a.email, a.created_at]) AS new_value, a.arrived_at
    FROM images a JOIN images b USING (change_no)
    WHERE a.row_kind = '+U' AND b.row_kind = '-U'
)
WHERE old_value IS DISTINCT FROM new_value
