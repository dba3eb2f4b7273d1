-- Counters for every choice of four filters.
SELECT
    tenant,
    coalesce(c.call_month, 'All') AS call_month,
    coalesce(c.region, 'All') AS region,
    coalesce(c.use_case, 'All') AS use_case,
    coalesce(c.language, 'All') AS language,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(disposed)::BIGINT AS disposed,
    sum(duration_sec)::BIGINT AS duration_sec,
    sum(positive)::BIGINT AS positive,
    sum(negative)::BIGINT AS negative,
    sum(other)::BIGINT AS other,
    sum(listen)::BIGINT AS listen
FROM clean_calls c
GROUP BY tenant, CUBE (c.call_month, c.region, c.use_case, c.language)
