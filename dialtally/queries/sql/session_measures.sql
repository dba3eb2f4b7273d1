-- Each call's time and counters.
SELECT
    session_id, tenant, time_source, call_date, call_hour, duration_sec,
    connected, disposed, positive, negative, other, listen
FROM strict_calls
