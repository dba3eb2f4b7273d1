-- Typed sessions and feed messages with their counters under the lenient rules.
WITH records AS (
    SELECT
        'table' AS origin, session_id, tenant,
        make_timestamp(epoch_us(created_at)) AS created_clock,
        start_time, duration, answer_time, call_status, code,
        raw_language, raw_state, raw_region, raw_use_case
    FROM flat_calls
    UNION ALL
    SELECT
        'feed', message_id, tenant, created_clock,
        start_time, stated_sec::VARCHAR, answer_time, call_status,
        upper(coalesce(disposition_code, '')),
        raw_language, raw_state, raw_region, raw_use_case
    FROM feed_messages
), trimmed AS (
    SELECT * REPLACE (
        regexp_replace(duration, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS duration,
        regexp_replace(answer_time, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS answer_time,
        regexp_replace(call_status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS call_status,
        regexp_replace(code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS code)
    FROM records
    WHERE created_clock IS NOT NULL
)
SELECT
    trimmed.*,
    coalesce(
        if(regexp_full_match(start_time, '\d{4}-\d\d?-\d\d?[T ]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
               AND start_time NOT LIKE '0000%',
           try_strptime(replace(start_time, 'T', ' '), '%Y-%m-%d %H:%M:%S'), NULL),
        created_clock) AS call_time,
    call_time::DATE AS call_date,
    hour(call_time)::INT AS call_hour,
    1 AS total,
    coalesce(if(regexp_full_match(duration, '[+-]?\d+'), try_cast(duration AS BIGINT), 0), 0)
        AS duration_sec,
    coalesce(answer_time <> '' AND lower(call_status) = 'completed', false)::INT AS connected,
    (code <> '')::INT AS disposed,
    (class.canonical IS NOT DISTINCT FROM 'positive')::INT AS positive,
    (class.canonical IS NOT DISTINCT FROM 'negative')::INT AS negative,
    disposed - positive - negative AS other,
    positive + negative AS listen
FROM trimmed
LEFT JOIN vocabulary class ON class.kind = 'disposition' AND class.term = code
