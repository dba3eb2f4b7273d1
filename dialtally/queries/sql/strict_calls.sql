-- Each call with its time and counters under the strict rules.
SELECT
    flat_calls.*,
    if(regexp_full_match(start_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           AND start_time NOT LIKE '0000%',
       try_cast(start_time AS TIMESTAMP), NULL) AS started_at,
    coalesce(started_at, make_timestamp(epoch_us(created_at)), TIMESTAMP '2020-01-01') AS call_time,
    CASE WHEN started_at IS NOT NULL THEN 'start_time'
         WHEN created_at IS NOT NULL THEN 'created_at'
         ELSE 'default' END AS time_source,
    call_time::DATE AS call_date,
    hour(call_time)::INT AS call_hour,
    1 AS total,
    if(regexp_full_match(duration, '[+-]?\d+'), try_cast(duration AS INT), NULL) AS stated_sec,
    coalesce(stated_sec, 0)::BIGINT AS duration_sec,
    (answer_time <> '' AND lower(call_status) = 'completed')::INT AS connected,
    (code <> '')::INT AS disposed,
    (class.canonical IS NOT DISTINCT FROM 'positive')::INT AS positive,
    (class.canonical IS NOT DISTINCT FROM 'negative')::INT AS negative,
    disposed - positive - negative AS other,
    positive + negative AS listen
FROM flat_calls
LEFT JOIN vocabulary class ON class.kind = 'disposition' AND class.term = code
