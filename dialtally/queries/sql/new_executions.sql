-- The executions that the refresh at the snapshot time processes.
SELECT DISTINCT tenant, execution_id, last_time IS NULL AS first_run
FROM executions
JOIN tenant_selection USING (tenant)
LEFT JOIN call_checkpoints USING (tenant)
WHERE selected
  AND (last_time IS NULL
       OR created_at > TIMESTAMPTZ '2024-05-22 16:30:00+00' - INTERVAL 72 HOURS
          AND NOT coalesce(list_contains(done_ids, execution_id), false))
