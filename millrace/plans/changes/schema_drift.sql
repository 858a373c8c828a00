-- The fields and JSON types in the after images of each source table.
-- uses: changes/envelopes
SELECT source_table, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS occurrences, min(arrived_at) AS first_seen_at, max(arrived_at) AS last_seen_at,
       field.key IN ('id', 'name', 'email', 'created_at') AS is_declared
FROM (FROM envelopes WHERE is_change AND op <> 'd'), json_each(doc, '$.after') field
GROUP BY ALL
