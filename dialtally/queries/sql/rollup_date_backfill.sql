-- The stored rollup after the first half of May 2024 is recounted.
WITH covered AS (SELECT tenant, last_time FROM refresh_modes WHERE mode <> 'first_run')
SELECT
    tenant, state, use_case, language, region, date_label, hour_label,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(disposed)::BIGINT AS disposed,
    sum(duration_sec)::DOUBLE AS duration_sec,
    sum(positive)::BIGINT AS positive,
    sum(negative)::BIGINT AS negative,
    sum(other)::BIGINT AS other,
    sum(listen)::BIGINT AS listen,
    recounted
FROM (
    SELECT *, false AS recounted
    FROM rollup_lines LEFT JOIN covered USING (tenant)
    WHERE last_time IS NULL OR (call_date BETWEEN '2024-05-01' AND '2024-05-15') IS NOT TRUE
    UNION ALL BY NAME
    SELECT *, true AS recounted
    FROM clean_calls JOIN covered USING (tenant)
    WHERE call_date BETWEEN '2024-05-01' AND '2024-05-15' AND (created_at > last_time) IS NOT TRUE
)
GROUP BY ALL
