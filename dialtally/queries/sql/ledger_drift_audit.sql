-- The days on which the stored ledger and the documents disagree.
SELECT
    tenant, channel, bill_date,
    CASE WHEN s.cost IS NULL THEN 'not_stored'
         WHEN d.cost IS NULL THEN 'not_in_source'
         ELSE 'changed' END AS status,
    s.cost::DOUBLE AS stored_cost,
    d.cost::DOUBLE AS source_cost,
    coalesce(bill_date <= latest - 3, false) AS out_of_reach
FROM stored_days s
FULL JOIN source_days d USING (tenant, channel, bill_date)
LEFT JOIN (
    SELECT tenant, channel, max(bill_date) AS latest
    FROM stored_days
    WHERE calls > 0 OR sms_count > 0 OR cost > 0
    GROUP BY ALL
) USING (tenant, channel)
WHERE NOT coalesce(
    s.cost = d.cost AND s.calls = d.calls AND s.duration_sec = d.duration_sec
        AND s.sms_count = d.sms_count AND s.sms_units = d.sms_units,
    false)
