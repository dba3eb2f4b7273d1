-- Each selected tenant's figures, from its calls.
SELECT
    tenant,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(positive)::BIGINT AS positive,
    sum(negative)::BIGINT AS negative,
    sum(other)::BIGINT AS other,
    sum(disposed)::BIGINT AS disposed,
    if(sum(total) = 0, 0, printf('%.2f', sum(connected) / sum(total) * 100)::DOUBLE) AS conn_pct,
    if(sum(connected) = 0, 0,
       least(100, printf('%.2f', sum(positive) / sum(connected) * 100)::DOUBLE)) AS success,
    if(sum(connected) = 0, 0,
       least(100, printf('%.2f', sum(disposed) / sum(connected) * 100)::DOUBLE)) AS efficiency_rate,
    sum(listen)::BIGINT AS listen,
    if(sum(connected) = 0, 0,
       printf('%.1f', sum(duration_sec)::DOUBLE / sum(connected))::DOUBLE) AS mht,
    printf('%.2f', sum(duration_sec)::DOUBLE / 3600)::DOUBLE AS duration_h
FROM strict_calls
JOIN tenant_selection USING (tenant)
WHERE selected
GROUP BY tenant
