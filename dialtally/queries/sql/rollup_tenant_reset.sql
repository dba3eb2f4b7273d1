-- The stored rollup after tenants without a checkpoint are recounted.
WITH lost AS (SELECT tenant FROM refresh_modes WHERE mode = 'first_run')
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
    rebuilt
FROM (
    SELECT *, false AS rebuilt FROM rollup_lines ANTI JOIN lost USING (tenant)
    UNION ALL BY NAME
    SELECT *, true AS rebuilt FROM clean_calls SEMI JOIN lost USING (tenant)
)
GROUP BY ALL
