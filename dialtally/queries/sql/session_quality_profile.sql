-- Flawed values per tenant.
SELECT
    tenant,
    count(*) AS sessions,
    count(*) - count(started_at) AS bad_start_time,
    count(*) - count(created_at) AS no_created_at,
    count(*) FILTER (duration <> '' AND coalesce(stated_sec, -1) < 0) AS bad_duration,
    count(*) FILTER (disposed > connected) AS outcome_unconnected,
    count(*) FILTER (connected = 1 AND language = 'unknown') AS connected_no_language,
    count(*) FILTER (state = 'UNKNOWN') AS unknown_state,
    count(*) FILTER (region = 'UNKNOWN') AS unknown_region,
    count(*) FILTER (use_case = 'UNKNOWN') AS unknown_use_case
FROM clean_calls
GROUP BY tenant
