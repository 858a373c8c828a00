-- The lines of the hourly warehouse loads.
-- uses: changes/last_hourly_images
SELECT hour_start, strftime(hour_start, 'cdc_%Y%m%d%H') AS label, id, name, email, created_at,
       (NOT is_write)::INTEGER AS delete_sign
FROM last_hourly_images
