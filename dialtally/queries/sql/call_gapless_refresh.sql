-- The stored rollup after a refresh by arrival time.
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
FROM (
    SELECT * FROM kept_rollup
    UNION ALL BY NAME
    SELECT *
    FROM clean_calls
    JOIN refresh_modes USING (tenant)
    WHERE (last_time IS NULL OR created_at > last_time)
      AND (created_at IS NULL OR created_at <= TIMESTAMPTZ '2024-05-22 16:30:00+00')
)
GROUP BY ALL
