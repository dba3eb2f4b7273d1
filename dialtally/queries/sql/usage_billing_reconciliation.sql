-- Recorded against billed calls per tenant and day.
SELECT
    *,
    CASE WHEN sessions = billed_calls THEN 'match'
         WHEN billed_calls = 0 THEN 'unbilled'
         WHEN sessions = 0 THEN 'no_sessions'
         ELSE 'mismatch' END AS status
FROM (
    SELECT
        tenant,
        coalesce(call_date, bill_date) AS report_date,
        count(total) AS sessions,
        sum(if(total IS NULL, 0, duration_sec))::BIGINT AS session_seconds,
        coalesce(sum(calls), 0)::BIGINT AS billed_calls,
        sum(if(total IS NULL, duration_sec, 0))::BIGINT AS billed_seconds,
        coalesce(sum(cost), 0)::DOUBLE AS billed_cost
    FROM (
        SELECT * FROM strict_calls
        UNION ALL BY NAME
        SELECT * FROM source_days WHERE channel = 'call'
    )
    GROUP BY ALL
)
