-- Both series of every tenant after the refresh, with the time at which its page was last drawn.
WITH lines AS (
    SELECT * FROM kept_rollup WHERE call_date IS NOT NULL
    UNION ALL BY NAME
    SELECT *, strftime(call_time, '%-I:00 %p') AS shown_hour
    FROM clean_calls SEMI JOIN incremental_sessions USING (session_id)
), keyed AS (
    SELECT
        *, 'date' AS series, strftime(call_date, '%d %b %Y') AS label,
        call_date - DATE '1970-01-01' AS place, '' AS spelling
    FROM lines
    UNION ALL
    SELECT *, 'hour', shown_hour, coalesce(call_hour, 24), hour_label
    FROM lines
    WHERE hour_label <> ''
)
SELECT
    tenant,
    series,
    row_number() OVER (PARTITION BY tenant, series ORDER BY place, spelling)::INT AS position,
    label,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(positive)::BIGINT AS positive,
    printf('%.2f', sum(duration_sec)::DOUBLE / 3600)::DOUBLE AS duration_h,
    if(tenant IN (SELECT tenant FROM incremental_sessions),
       TIMESTAMPTZ '2024-05-22 16:30:00+00', TIMESTAMPTZ '2024-05-22 15:30:00+00') AS drawn_at
FROM keyed
GROUP BY tenant, series, label, place, spelling
