-- The call checkpoints after the refresh.
SELECT
    tenant,
    mode IS NOT NULL AS advanced,
    if(mode IS NULL, last_time, TIMESTAMPTZ '2024-05-22 16:30:00+00') AS last_time,
    count(*) FILTER (position <= 5000) AS done_count,
    count(*) FILTER (position > 5000) AS dropped_count
FROM call_checkpoints
FULL JOIN (
    SELECT tenant, mode
    FROM refresh_modes
    WHERE last_time IS NOT NULL OR tenant IN (SELECT tenant FROM call_sessions)
) USING (tenant)
LEFT JOIN processed_executions USING (tenant)
GROUP BY ALL
