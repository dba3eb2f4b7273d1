-- The ledger after the nightly run, with exact costs.
SELECT
    tenant, channel, bill_date,
    sum(cost) AS cost,
    sum(calls)::BIGINT AS calls,
    sum(duration_sec)::BIGINT AS duration_sec,
    sum(sms_count)::BIGINT AS sms_count,
    sum(sms_units)::BIGINT AS sms_units
FROM (
    SELECT *
    FROM stored_days
    LEFT JOIN billing_cutoffs USING (tenant, channel)
    WHERE coalesce(action, 'keep') <> 'replace' OR bill_date <= cutoff
    UNION ALL
    SELECT *
    FROM source_days
    JOIN billing_cutoffs USING (tenant, channel)
    WHERE action = 'full' OR bill_date > cutoff
)
GROUP BY ALL
