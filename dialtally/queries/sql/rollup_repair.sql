-- The stored rollup, cleaned again and with its labels parsed.
SELECT
    tenant, line.state, u.use_case, l.language, line.region,
    coalesce(strftime(call_date, '%d-%m-%Y'), date_label) AS date_label,
    hour_label, call_date, call_hour,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(disposed)::BIGINT AS disposed,
    sum(duration_sec)::DOUBLE AS duration_sec,
    sum(positive)::BIGINT AS positive,
    sum(negative)::BIGINT AS negative,
    sum(other)::BIGINT AS other,
    sum(listen)::BIGINT AS listen
FROM rollup_lines line
JOIN clean_values l ON l.raw = line.language
JOIN clean_values u ON u.raw = line.use_case
GROUP BY ALL
