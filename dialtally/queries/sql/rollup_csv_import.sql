-- The stored rollup with one row per key.
SELECT
    tenant, state, use_case, language, region, date_label, hour_label,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(disposed)::BIGINT AS disposed,
    sum(duration_sec)::DOUBLE AS duration_sec,
    sum(positive)::BIGINT AS positive,
    sum(negative)::BIGINT AS negative,
    sum(other)::BIGINT AS other,
    sum(listen)::BIGINT AS listen
FROM rollup_lines
GROUP BY ALL
