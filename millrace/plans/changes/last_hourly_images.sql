-- The last image of each id in each hour.
-- uses: changes/keyed_images
SELECT *, date_trunc('hour', arrived_at) AS hour_start
FROM keyed_images
QUALIFY row_number() OVER (PARTITION BY id, hour_start ORDER BY image_rank DESC) = 1
