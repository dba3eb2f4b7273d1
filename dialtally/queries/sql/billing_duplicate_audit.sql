-- Groups of equal billing documents.
SELECT
    tenant, channel, bill_date,
    min(doc_id) AS first_doc_id,
    count(*) AS copies,
    (sum(cost) - cost)::DOUBLE AS excess_cost
FROM billing_documents
WHERE bill_date IS NOT NULL AND greatest(calls, sms_count, cost) > 0
GROUP BY tenant, channel, bill_date, cost, calls, duration_sec, sms_count, sms_units
HAVING count(*) > 1
