-- The stored ledger after April 2024 is read again for the billed tenants.
WITH april AS (
    SELECT source_days.*
    FROM source_days JOIN tenants USING (tenant)
    WHERE included AND strftime(bill_date, '%Y-%m') = '2024-04'
)
SELECT *
FROM stored_days kept
WHERE strftime(bill_date, '%Y-%m') <> '2024-04'
   OR NOT EXISTS (SELECT 1 FROM april WHERE tenant = kept.tenant AND channel = kept.channel)
UNION ALL
SELECT * FROM april
