-- Each billed tenant's call results per period.
SELECT
    t.tenant,
    period_name,
    count(total) AS total,
    coalesce(sum(connected), 0)::BIGINT AS connected,
    coalesce(sum(positive), 0)::BIGINT AS positive,
    coalesce(sum(duration_sec), 0)::BIGINT AS duration_sec,
    count(DISTINCT call_date) AS active_days,
    coalesce(sum(connected) / count(total) * 100, 0) AS conn_pct
FROM tenants t
JOIN report_periods ON included
LEFT JOIN strict_calls c ON c.tenant = t.tenant AND call_date BETWEEN period_start AND period_end
GROUP BY ALL
