-- The live rows, once for each kind of replica.
-- uses: replicas/final_state
SELECT unnest(['database', 'lake', 'warehouse']) AS target, * FROM final_state
