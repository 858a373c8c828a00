-- The replica at three past instants.
-- uses: changes/keyed_images
SELECT as_of, id, name, email, created_at
FROM (
    VALUES (TIMESTAMP '2024-02-29 20:00:00'), (TIMESTAMP '2024-03-01 00:30:00'),
           (TIMESTAMP '2024-03-01 04:00:00')
) instants (as_of)
JOIN keyed_images ON arrived_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY image_rank DESC) = 1 AND is_write
