-- The billing documents summed by day, with exact costs.
SELECT
    tenant, channel, bill_date,
    sum(cost) AS cost,
    sum(calls)::BIGINT AS calls,
    sum(duration_sec)::BIGINT AS duration_sec,
    sum(sms_count)::BIGINT AS sms_count,
    sum(sms_units)::BIGINT AS sms_units
FROM billing_documents
WHERE bill_date IS NOT NULL
GROUP BY ALL
