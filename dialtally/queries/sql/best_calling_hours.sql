-- Hours ranked by connect rate per state and use case.
SELECT
    state, use_case, call_hour,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(positive)::BIGINT AS positive,
    sum(connected) / count(*) * 100 AS conn_pct,
    row_number() OVER (
        PARTITION BY state, use_case
        ORDER BY sum(connected) / count(*) DESC, count(*) DESC, call_hour
    )::INT AS position
FROM clean_calls
WHERE time_source = 'start_time'
GROUP BY state, use_case, call_hour
HAVING count(*) >= 20
