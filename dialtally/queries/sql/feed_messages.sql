-- Each message of the JSON feed once, with its fields as text and its status.
SELECT
    message_id,
    tenant,
    if(json_type(doc, '$.created_at') = 'OBJECT',
       doc ->> '/created_at/$date', doc ->> '$.created_at') AS stamp,
    if(regexp_full_match(stamp, '\d{4}-\d\d-\d\d'
           || '([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
           || '(Z|[+-](([01]\d|2[0-2]):\d\d|23:[0-5]\d))?)?')
           AND stamp NOT LIKE '0000%',
       try_cast(left(regexp_replace(stamp, '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP),
       NULL) AS created_clock,
    CASE WHEN doc IS NULL THEN 'malformed'
         WHEN created_clock IS NULL THEN 'no_created_at'
         ELSE 'ok' END AS status,
    doc ->> '$.call_info.Duration' AS duration,
    regexp_replace(duration, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare_duration,
    CASE WHEN json_type(doc, '$.call_info.Duration') = 'DOUBLE'
             THEN try_cast(trunc(duration::DOUBLE) AS BIGINT)
         WHEN regexp_full_match(bare_duration, '[+-]?\d+')
             THEN try_cast(bare_duration AS BIGINT) END AS stated_sec,
    doc ->> '$.execution_id' AS execution_id,
    doc ->> '$.call_info.StartTime' AS start_time,
    doc ->> '$.call_info.AnswerTime' AS answer_time,
    doc ->> '$.call_info.CallStatus' AS call_status,
    doc ->> '$.model_data.disposition_code' AS disposition_code,
    doc ->> '$.model_data.language_detected' AS language_detected,
    doc ->> '$.user_info.row.CAMPAIGN_FLAG' AS campaign_flag,
    coalesce(language_detected, '') AS raw_language,
    coalesce(campaign_flag, '') AS raw_use_case,
    coalesce(doc ->> '$.user_info.row.STATE', '') AS raw_state,
    coalesce(doc ->> '$.user_info.row.REGION', '') AS raw_region
FROM (
    SELECT DISTINCT
        message_id,
        tenant,
        if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS doc
    FROM session_feed
)
