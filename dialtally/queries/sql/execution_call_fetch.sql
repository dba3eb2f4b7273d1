-- The calls of resumed tenants' new executions, with the number of days that hold each execution.
WITH wanted AS (
    SELECT *, make_timestamp(epoch_us(created_at))::DATE AS arrival_date
    FROM strict_calls JOIN new_executions USING (tenant, execution_id)
    WHERE NOT first_run
)
SELECT
    session_id, tenant, execution_id, arrival_date,
    count(DISTINCT [arrival_date]) OVER (PARTITION BY tenant, execution_id) AS execution_days,
    call_date, call_hour, duration_sec, connected
FROM wanted
