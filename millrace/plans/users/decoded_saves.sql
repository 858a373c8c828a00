-- The user records with their partition and offset.
-- uses: users/saves
SELECT * EXCLUDE (arrived_at) FROM saves
