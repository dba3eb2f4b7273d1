-- Results per execution known from polls or from calls.
SELECT
    tenant,
    execution_id,
    CASE WHEN count(total) = 0 THEN 'empty'
         WHEN count(polled_at) = 0 THEN 'orphan'
         ELSE 'matched' END AS status,
    min(created_at) FILTER (total IS NULL) AS created_at,
    count(total) AS total,
    coalesce(sum(connected), 0)::BIGINT AS connected,
    coalesce(sum(positive), 0)::BIGINT AS positive,
    coalesce(sum(duration_sec), 0)::BIGINT AS duration_sec,
    max(created_at) FILTER (total IS NOT NULL) AS last_session_at
FROM (
    SELECT * FROM executions
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(execution_id, '') AS execution_id) FROM strict_calls
)
GROUP BY tenant, execution_id
