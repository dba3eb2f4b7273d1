-- Each tenant's figures by date.
SELECT
    tenant,
    call_date,
    strftime(call_date, '%d %b %Y') AS label,
    row_number() OVER (PARTITION BY tenant ORDER BY call_date)::INT AS position,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(positive)::BIGINT AS positive,
    printf('%.2f', sum(duration_sec)::DOUBLE / 3600)::DOUBLE AS duration_h
FROM rollup_lines
WHERE call_date IS NOT NULL
GROUP BY tenant, call_date
