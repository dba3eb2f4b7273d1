-- Calls per hour by uncleaned dimensions.
SELECT
    tenant, call_date, call_hour, raw_state, raw_region,
    coalesce(lower(model_data.language_detected), 'unknown') AS raw_language,
    coalesce(user_info.row.CAMPAIGN_FLAG, 'UNKNOWN') AS raw_use_case,
    coalesce(user_info.row.CAMPAIGN_NAME, 'UNKNOWN') AS raw_campaign,
    sum(total)::BIGINT AS total,
    sum(duration_sec)::BIGINT AS duration_sec,
    sum(connected)::BIGINT AS connected,
    sum(disposed)::BIGINT AS disposed,
    sum(positive)::BIGINT AS positive,
    sum(negative)::BIGINT AS negative
FROM strict_calls
JOIN call_sessions USING (session_id, tenant)
GROUP BY ALL
