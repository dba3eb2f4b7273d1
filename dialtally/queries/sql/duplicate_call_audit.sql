-- Groups of records that differ only in their id.
SELECT
    min(session_id) AS first_session_id,
    max(session_id) AS last_session_id,
    tenant, execution_id, created_at,
    count(*) AS copies
FROM call_sessions
WHERE created_at IS NOT NULL
GROUP BY
    tenant, execution_id, created_at,
    call_info.StartTime, call_info.Duration, call_info.AnswerTime, call_info.CallStatus,
    model_data.disposition_code, model_data.language_detected,
    user_info.row.STATE, user_info.row.REGION,
    user_info.row.CAMPAIGN_NAME, user_info.row.CAMPAIGN_FLAG
HAVING count(*) > 1
