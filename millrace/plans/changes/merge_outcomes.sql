-- What each hourly merge does to the ids that it touches.
-- uses: changes/last_hourly_images
WITH merges AS (
    SELECT hour_start, live_row, is_write,
           lag(live_row) OVER (PARTITION BY id ORDER BY hour_start) AS old_row,
           old_row IS NOT NULL AS was_live
    FROM last_hourly_images
)
SELECT hour_start, count(*) FILTER (is_write AND NOT was_live) AS inserted,
       count(*) FILTER (is_write AND was_live AND old_row IS DISTINCT FROM live_row) AS updated,
       count(*) FILTER (is_write AND old_row IS NOT DISTINCT FROM live_row) AS unchanged,
       count(*) FILTER (was_live AND NOT is_write) AS deleted,
       count(*) FILTER (NOT was_live AND NOT is_write) AS still_absent,
       (sum(inserted - deleted) OVER (ORDER BY hour_start))::BIGINT AS live_rows
FROM merges
GROUP BY hour_start
