-- Each user's sessions, separated by more than 30 minutes of silence.
-- uses: traffic/activity
WITH pauses AS (
    SELECT username, arrived_at,
           arrived_at - lag(arrived_at) OVER (PARTITION BY username ORDER BY arrived_at) AS pause
    FROM activity
    WHERE username IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER so_far AS session_no
    FROM pauses
    WINDOW so_far AS (PARTITION BY username ORDER BY arrived_at)
)
SELECT username, min(arrived_at) AS session_start, max(arrived_at) AS last_seen_at,
       count(*) AS record_count
FROM numbered
GROUP BY username, session_no
