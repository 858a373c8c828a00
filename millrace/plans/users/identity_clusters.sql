-- The ids that shared addresses connect, found by spreading ids over the links until none is new.
-- uses: users/saves
WITH RECURSIVE holdings AS (
    SELECT DISTINCT id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address
    FROM saves
    WHERE id IS NOT NULL
), links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM holdings a JOIN holdings b USING (address)
    WHERE contains(address, '@') AND NOT ends_with(address, '.invalid')
), reached (id, origin) AS (
    SELECT id, id FROM holdings
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id
