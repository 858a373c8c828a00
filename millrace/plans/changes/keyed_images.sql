-- The images that have an id, with their values as a struct, and as live_row if they write them.
-- uses: changes/images
SELECT *, struct_pack(name, email, created_at) AS fields,
       CASE WHEN is_write THEN fields END AS live_row
FROM images
WHERE id IS NOT NULL
