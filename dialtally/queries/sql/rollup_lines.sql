-- The stored rollup's lines with typed counters and parsed labels.
WITH parsed AS (
    SELECT
        *,
        list_transform(
            list_transform(
                [total, connected, disposed, duration_sec, positive, negative, other, listen],
                lambda cell: regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
            lambda cell: if(regexp_full_match(cell, '[+-]?\d{1,12}(\.\d+)?'), cell, '0')
        ) AS numbers,
        list_transform(numbers, lambda number: split_part(number, '.', 1)::BIGINT) AS counts,
        regexp_replace(date_label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare_date,
        upper(regexp_replace(hour_label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
            AS bare_hour,
        if(regexp_full_match(bare_hour, '(0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M'),
           try_strptime(bare_hour, '%I:%M:%S %p'), NULL) AS clock
    FROM stored_rollup
)
SELECT
    tenant,
    coalesce(state, '') AS state,
    coalesce(use_case, '') AS use_case,
    coalesce(language, '') AS language,
    coalesce(region, '') AS region,
    coalesce(date_label, '') AS date_label,
    coalesce(hour_label, '') AS hour_label,
    CASE WHEN contains(bare_date, '0000') THEN NULL
         WHEN regexp_full_match(bare_date, '\d\d?-\d\d?-\d{4}')
             THEN try_strptime(bare_date, '%d-%m-%Y')
         WHEN regexp_full_match(bare_date, '\d{4}-\d\d?-\d\d?')
             THEN try_strptime(bare_date, '%Y-%m-%d') END::DATE AS call_date,
    hour(clock)::INT AS call_hour,
    coalesce(strftime(clock, '%-I:%M %p'), hour_label) AS shown_hour,
    counts[1] AS total,
    counts[2] AS connected,
    if(disposed IS NULL, counts[5] + counts[6], counts[3]) AS disposed,
    numbers[4]::DOUBLE AS duration_sec,
    counts[5] AS positive,
    counts[6] AS negative,
    counts[7] AS other,
    counts[8] AS listen
FROM parsed
