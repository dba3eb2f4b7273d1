-- Each tenant's figures by hour label.
SELECT
    tenant,
    hour_label,
    shown_hour AS label,
    row_number() OVER (PARTITION BY tenant ORDER BY call_hour NULLS LAST, hour_label)::INT
        AS position,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(positive)::BIGINT AS positive,
    printf('%.2f', sum(duration_sec)::DOUBLE / 3600)::DOUBLE AS duration_h
FROM rollup_lines
WHERE call_date IS NOT NULL AND hour_label <> ''
GROUP BY tenant, hour_label, shown_hour, call_hour
