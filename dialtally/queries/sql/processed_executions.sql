-- All counted executions, numbered from each tenant's newest.
SELECT
    tenant,
    execution_id,
    max(created_at) AS created_at,
    row_number() OVER (
        PARTITION BY tenant ORDER BY max(created_at) DESC NULLS LAST, execution_id DESC
    )::INT AS position
FROM (
    SELECT tenant, unnest(done_ids) AS execution_id FROM call_checkpoints
    UNION
    SELECT tenant, execution_id FROM new_executions
)
LEFT JOIN executions USING (tenant, execution_id)
WHERE execution_id IS NOT NULL
GROUP BY tenant, execution_id
