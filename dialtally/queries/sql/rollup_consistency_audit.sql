-- Contradictory lines of the stored rollup per tenant.
SELECT
    tenant,
    count(*) AS lines,
    count(*) FILTER (list_min([total, connected, disposed, positive, negative, other, listen]) < 0)
        AS negative_count,
    count(*) FILTER (connected > total OR disposed > total) AS above_total,
    count(*) FILTER (disposed - positive - negative <> other) AS outcomes_disagree,
    count(*) FILTER (listen - positive <> negative) AS listen_disagrees,
    count(*) - count(call_date) AS unreadable_date,
    count(*) - count(call_hour) AS unreadable_hour
FROM rollup_lines
GROUP BY tenant
