-- The users table after all saves, without its audit time.
-- uses: users/latest_saves
SELECT id, username, email, created_at FROM latest_saves
UNION ALL
SELECT id, username, email, created_at FROM user_target ANTI JOIN latest_saves USING (id)
