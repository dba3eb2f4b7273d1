-- The billed tenants' periods over the stored, the source, the restated and the closed ledger.
WITH ledgers AS (
    SELECT 'stored' AS ledger, * FROM stored_days
    UNION ALL SELECT 'source', * FROM source_days
    UNION ALL SELECT 'restated', * FROM restated_days
    UNION ALL SELECT 'closed', * FROM closed_days
), grid AS (
    SELECT
        unnest(['stored', 'source', 'restated', 'closed']) AS ledger,
        tenant, period_name, display_name, period_start, period_end
    FROM tenants
    JOIN report_periods ON included
)
SELECT
    grid.*,
    greatest(coalesce(sum(d.calls), 0), max(f.calls))::BIGINT AS calls,
    round_even(greatest(coalesce(sum(d.cost) FILTER (channel = 'call'), 0), max(f.cost)), 2)::DOUBLE
        AS call_cost,
    greatest(coalesce(sum(d.duration_sec), 0), max(f.duration_sec))::BIGINT AS duration_sec,
    coalesce(sum(sms_count), 0)::BIGINT AS sms_count,
    coalesce(sum(sms_units), 0)::BIGINT AS sms_units,
    round_even(coalesce(sum(d.cost) FILTER (channel = 'sms'), 0), 2)::DOUBLE AS sms_cost
FROM grid
LEFT JOIN billing_floors f USING (tenant, period_name)
LEFT JOIN ledgers d
    ON d.ledger = grid.ledger AND d.tenant = grid.tenant
   AND bill_date BETWEEN period_start AND period_end
GROUP BY ALL
