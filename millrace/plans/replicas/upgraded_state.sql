-- The live rows, with phone and logins for those last written from 01:00 on.
-- uses: changes/envelopes
-- uses: changes/keyed_images
SELECT id, name, email, created_at, doc ->> '$.after.phone' AS phone,
       TRY_CAST(regexp_extract(doc ->> '$.after.logins', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
           AS logins
FROM keyed_images
LEFT JOIN (FROM envelopes WHERE arrived_at >= '2024-03-01 01:00:00') USING (change_no)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY image_rank DESC) = 1 AND is_write
