-- Runs of days without a billing document.
SELECT
    tenant,
    channel,
    earlier.bill_date + 1 AS gap_start,
    min(later.bill_date) - 1 AS gap_end,
    (gap_end - gap_start + 1)::INT AS days
FROM source_days earlier
JOIN source_days later USING (tenant, channel)
WHERE later.bill_date > earlier.bill_date
GROUP BY tenant, channel, earlier.bill_date
HAVING days > 0
