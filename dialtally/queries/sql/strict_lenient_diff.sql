-- Differences between the two readings per tenant.
SELECT
    tenant,
    count(*) AS sessions,
    count(*) - count(origin) AS dropped,
    count(*) FILTER (s.call_date <> l.call_date OR s.call_hour <> l.call_hour) AS hour_changed,
    count(*) FILTER (s.duration_sec <> l.duration_sec) AS duration_changed,
    count(*) FILTER (s.connected <> l.connected) AS connected_changed,
    count(*) FILTER (s.positive <> l.positive OR s.negative <> l.negative OR s.other <> l.other)
        AS outcome_changed
FROM strict_calls s
LEFT JOIN (SELECT * FROM lenient_calls WHERE origin = 'table') l USING (tenant, session_id)
GROUP BY tenant
