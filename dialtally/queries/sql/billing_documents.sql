-- The documents of both channels, with their date if it is real.
SELECT *, if(year BETWEEN 1 AND 9999, try(make_date(year, month, day)), NULL) AS bill_date
FROM (
    SELECT
        'call' AS channel, doc_id, tenant, year, month, day,
        coalesce(stats.total_cost, 0) AS cost,
        coalesce(stats.total_calls, 0) AS calls,
        coalesce(stats.total_duration_seconds, 0) AS duration_sec,
        0 AS sms_count,
        0 AS sms_units
    FROM call_billing
    UNION ALL
    SELECT
        'sms', doc_id, tenant, year, month, day,
        coalesce(total_cost, total_production_cost, 0),
        0,
        0,
        coalesce(summary.total_sms_count, 0),
        coalesce(summary.total_sms_units, 0)
    FROM sms_billing
)
