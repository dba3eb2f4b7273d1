-- How the refresh reads each selected tenant.
SELECT
    tenant,
    last_time,
    count(execution_id) AS executions,
    CASE WHEN last_time IS NULL THEN 'first_run'
         WHEN count(execution_id) > 0 THEN 'new_executions'
         ELSE 'late_sessions' END AS mode
FROM tenant_selection
LEFT JOIN call_checkpoints USING (tenant)
LEFT JOIN new_executions USING (tenant)
WHERE selected
GROUP BY tenant, last_time
