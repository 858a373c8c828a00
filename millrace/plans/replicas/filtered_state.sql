-- The id and email of the live rows whose email ends in .example.
-- uses: replicas/final_state
SELECT id, email FROM final_state WHERE ends_with(email, '.example')
