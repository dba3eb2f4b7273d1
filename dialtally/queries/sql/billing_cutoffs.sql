-- What the nightly run reads and does per billed tenant and channel.
WITH accounts AS (
    SELECT
        tenant,
        channel,
        max(bill_date) FILTER (calls > 0 OR sms_count > 0 OR cost > 0) AS latest_active_date,
        latest_active_date - 3 AS cutoff
    FROM (SELECT tenant, unnest(['call', 'sms']) AS channel FROM tenants WHERE included)
    LEFT JOIN stored_days USING (tenant, channel)
    GROUP BY tenant, channel
), counted AS (
    SELECT
        *,
        (SELECT count(*)
         FROM billing_documents d
         WHERE d.tenant = a.tenant AND d.channel = a.channel
           AND (cutoff IS NULL
                OR year > year(cutoff)
                OR year = year(cutoff) AND month > month(cutoff)
                OR year = year(cutoff) AND month = month(cutoff) AND day > day(cutoff))
        ) AS documents,
        (SELECT count(*)
         FROM stored_days s
         WHERE s.tenant = a.tenant AND s.channel = a.channel AND bill_date > cutoff) AS tail_days
    FROM accounts a
)
SELECT
    *,
    CASE WHEN cutoff IS NULL THEN 'full' WHEN documents = 0 THEN 'keep' ELSE 'replace' END AS action
FROM counted
