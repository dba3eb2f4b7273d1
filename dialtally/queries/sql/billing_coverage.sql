-- The reach of each billed tenant's stored ledger.
SELECT
    tenant,
    max(bill_date) FILTER (channel = 'call' AND (calls > 0 OR cost > 0)) AS latest_call_date,
    max(bill_date) FILTER (channel = 'sms' AND (sms_count > 0 OR cost > 0)) AS latest_sms_date,
    count(*) FILTER (channel = 'call') AS call_days_cached,
    count(*) FILTER (channel = 'sms') AS sms_days_cached
FROM tenants
LEFT JOIN stored_days USING (tenant)
WHERE included
GROUP BY tenant
