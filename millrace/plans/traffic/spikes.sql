-- The minutes with over three times the mean traffic of the 30 minutes before them.
-- uses: traffic/minute_traffic
SELECT window_start, record_count, unique_users,
       coalesce(sum(record_count) OVER recent, 0) / 30 AS baseline
FROM minute_traffic
WINDOW recent AS (
    ORDER BY window_start RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
QUALIFY record_count * 30 > 3 * coalesce(sum(record_count) OVER recent, 0)
    AND window_start >= min(window_start) OVER () + INTERVAL 30 MINUTE
