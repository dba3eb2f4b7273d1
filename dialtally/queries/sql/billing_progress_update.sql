-- The billing checkpoints after the nightly run.
WITH channels AS (
    SELECT
        tenant,
        channel,
        (SELECT count(*) FROM restated_days r WHERE r.tenant = c.tenant AND r.channel = c.channel)
            AS days,
        (SELECT max(greatest(bill_date, latest_active_date))
         FROM source_days s
         WHERE s.tenant = c.tenant AND s.channel = c.channel
           AND (cutoff IS NULL OR bill_date > cutoff)) AS reached
    FROM billing_cutoffs c
)
SELECT
    tenant,
    if(c.days IS NULL, last_run, TIMESTAMPTZ '2024-05-22 16:30:00+00') AS last_run,
    coalesce(c.days, call_days_cached) AS call_days_cached,
    coalesce(s.days, sms_days_cached) AS sms_days_cached,
    coalesce(c.reached, call_last_date) AS call_last_date,
    coalesce(s.reached, sms_last_date) AS sms_last_date
FROM (SELECT * FROM channels WHERE channel = 'call') c
JOIN (SELECT * FROM channels WHERE channel = 'sms') s USING (tenant)
FULL JOIN billing_checkpoints USING (tenant)
