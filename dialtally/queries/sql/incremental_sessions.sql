-- The calls that the refresh reads.
SELECT session_id, tenant, mode
FROM call_sessions
JOIN refresh_modes USING (tenant)
LEFT JOIN new_executions USING (tenant, execution_id)
WHERE mode = 'first_run'
   OR mode = 'new_executions' AND first_run IS NOT NULL
   OR mode = 'late_sessions' AND created_at > last_time
