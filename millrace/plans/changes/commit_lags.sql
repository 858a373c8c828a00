-- The milliseconds from commit to arrival per source database and hour, in ascending order.
-- uses: changes/envelopes
SELECT source_db, date_trunc('hour', arrived_at) AS hour_start,
       list_sort(list(epoch_ms(arrived_at) - ts_ms)) AS lags
FROM envelopes
WHERE is_change AND op <> 'r' AND ts_ms IS NOT NULL
GROUP BY ALL
