-- The ledger after a nightly run that sets cutoffs by past days and never adds to a stored day.
WITH accounts AS (
    SELECT
        tenant,
        channel,
        coalesce(
            max(bill_date - 3) FILTER (
                bill_date <= DATE '2024-05-22' AND (calls > 0 OR sms_count > 0 OR cost > 0)),
            DATE '-infinity') AS cutoff
    FROM (SELECT tenant, unnest(['call', 'sms']) AS channel FROM tenants WHERE included)
    LEFT JOIN stored_days USING (tenant, channel)
    GROUP BY tenant, channel
), fresh AS (
    SELECT *
    FROM billing_daily_ledger
    JOIN accounts USING (tenant, channel)
    WHERE bill_date > cutoff
)
SELECT * EXCLUDE (cutoff) FROM fresh
UNION ALL
SELECT *
FROM ledger_json_import s
WHERE NOT EXISTS (
    SELECT 1
    FROM fresh f
    WHERE f.tenant = s.tenant AND f.channel = s.channel AND s.bill_date > cutoff)
