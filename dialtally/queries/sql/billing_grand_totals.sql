-- The stored ledger's report summed over tenants.
SELECT
    period_name, period_start, period_end,
    coalesce(sum(calls), 0)::BIGINT AS call_calls,
    coalesce(sum(call_cost::DECIMAL(30, 2)), 0)::DOUBLE AS call_cost,
    coalesce(sum(sms_count), 0)::BIGINT AS sms_count,
    coalesce(sum(sms_cost::DECIMAL(30, 2)), 0)::DOUBLE AS sms_cost
FROM report_periods
LEFT JOIN billing_offline_report USING (period_name, period_start, period_end)
GROUP BY ALL
