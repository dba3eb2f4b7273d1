-- The text fields of each call, with null as empty text.
SELECT
    session_id, tenant, execution_id, created_at,
    coalesce(call_info.StartTime, '') AS start_time,
    coalesce(call_info.Duration, '') AS duration,
    coalesce(call_info.AnswerTime, '') AS answer_time,
    coalesce(call_info.CallStatus, '') AS call_status,
    upper(coalesce(model_data.disposition_code, '')) AS code,
    coalesce(model_data.language_detected, '') AS raw_language,
    coalesce(user_info.row.STATE, '') AS raw_state,
    coalesce(user_info.row.REGION, '') AS raw_region,
    coalesce(user_info.row.CAMPAIGN_FLAG, '') AS raw_use_case,
    coalesce(nullif(user_info.row.CAMPAIGN_NAME, ''), 'UNKNOWN') AS campaign
FROM call_sessions
