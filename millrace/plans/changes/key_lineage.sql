-- Each change of an id, followed move by move to the last id of its row.
-- uses: changes/envelopes
WITH RECURSIVE moves AS (
    FROM envelopes WHERE is_change AND op = 'u' AND before_id <> after_id
), successors AS MATERIALIZED (
    SELECT m.change_no, n.change_no AS next_no, n.after_id AS next_id
    FROM moves m ASOF JOIN moves n ON n.before_id = m.after_id AND n.change_no > m.change_no
), walks (change_no, reached_no, reached_id, hops) AS (
    SELECT change_no, change_no, after_id, 1::BIGINT FROM moves
    UNION ALL
    SELECT w.change_no, next_no, next_id, hops + 1
    FROM walks w JOIN successors s ON s.change_no = reached_no
)
SELECT partition_no, msg_offset, before_id AS old_id, after_id AS new_id,
       arg_max(reached_id, hops) AS final_id, max(hops) AS hops
FROM moves JOIN walks USING (change_no)
GROUP BY ALL
