-- The shop events of everyone but the members whose last image is a delete.
-- uses: changes/keyed_images
WITH erased AS (
    FROM keyed_images WHERE source_table = 'members'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY image_rank DESC) = 1 AND row_kind = '-D'
)
SELECT e.* FROM behavior_log e ANTI JOIN erased ON user_id = id
