-- How each declared field of the user records was written, per hour.
-- uses: topics/parsed_messages
-- uses: users/saves
WITH fields AS (
    SELECT date_trunc('hour', s.arrived_at) AS hour_start, doc,
           unnest(['id', 'username', 'email', 'created_at']) AS field_name,
           unnest([id IS NULL, username IS NULL, email IS NULL, created_at IS NULL]) AS reads_null
    FROM saves s JOIN parsed_messages USING (partition_no, msg_offset)
    WHERE topic = 'user_topic'
)
SELECT hour_start, field_name,
       count(*) FILTER (json_type(doc, field_name) IS NULL) AS absent_count,
       count(*) FILTER (json_type(doc, field_name) = 'NULL') AS null_count,
       count(*) FILTER (json_type(doc, field_name) <> 'NULL' AND reads_null) AS unconvertible_count,
       count(*) FILTER (NOT reads_null) AS valid_count
FROM fields
GROUP BY ALL
