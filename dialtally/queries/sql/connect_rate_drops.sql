-- Each tenant's days against the 28 days before.
WITH days AS (
    SELECT tenant, call_date, count(*) AS total, sum(connected)::BIGINT AS connected
    FROM strict_calls
    GROUP BY ALL
)
SELECT
    d.*,
    coalesce(sum(b.total), 0)::BIGINT AS baseline_total,
    coalesce(sum(b.connected), 0)::BIGINT AS baseline_connected,
    d.total >= 20 AND baseline_total >= 20
        AND 2 * d.connected * baseline_total < baseline_connected * d.total AS alert
FROM days d
LEFT JOIN days b ON b.tenant = d.tenant AND d.call_date - b.call_date BETWEEN 1 AND 28
GROUP BY d.tenant, d.call_date, d.total, d.connected
