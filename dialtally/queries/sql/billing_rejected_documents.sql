-- The documents without a real date.
SELECT
    channel, doc_id, tenant,
    CASE WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'missing_field'
         WHEN year < 1 OR year > 9999 THEN 'bad_year'
         WHEN month < 1 OR month > 12 THEN 'bad_month'
         ELSE 'bad_day' END AS reason,
    if(channel = 'call', calls, sms_count) AS quantity,
    cost::DOUBLE AS cost
FROM billing_documents
WHERE bill_date IS NULL
