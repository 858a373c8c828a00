-- The three busiest users of each minute.
-- uses: traffic/activity
SELECT window_start, (row_number() OVER busiest)::INTEGER AS rank_no, username, record_count,
       record_count / sum(record_count) OVER (PARTITION BY window_start) AS traffic_share
FROM (
    SELECT date_trunc('minute', arrived_at) AS window_start, username, count(*) AS record_count
    FROM activity
    GROUP BY ALL
)
WINDOW busiest AS (PARTITION BY window_start ORDER BY username IS NULL, record_count DESC, username)
QUALIFY rank_no <= 3 AND username IS NOT NULL
