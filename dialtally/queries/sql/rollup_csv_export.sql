-- The lines of the exported CSV.
SELECT
    tenant, state, use_case, language, region, date_label, hour_label, total, connected,
    printf('%.2f', connected / total * 100)::DOUBLE AS connected_rate,
    duration_sec,
    printf('%.4f', duration_sec / 60)::DOUBLE AS duration_min,
    printf('%.4f', duration_sec / 3600)::DOUBLE AS duration_hours,
    positive, negative, other, disposed,
    if(connected = 0, 0, printf('%.2f', listen / connected * 100)::DOUBLE) AS success_rate,
    if(connected = 0, 0, printf('%.2f', disposed / connected * 100)::DOUBLE) AS efficiency_rate,
    listen,
    if(connected = 0, 0, printf('%.6f', listen / connected * 100)::DOUBLE) AS listen_rate
FROM (
    SELECT
        tenant, state, use_case, language, region, date_label, hour_label,
        sum(total)::BIGINT AS total,
        sum(connected)::BIGINT AS connected,
        sum(disposed)::BIGINT AS disposed,
        sum(duration_sec)::BIGINT AS duration_sec,
        sum(positive)::BIGINT AS positive,
        sum(negative)::BIGINT AS negative,
        sum(other)::BIGINT AS other,
        sum(listen)::BIGINT AS listen
    FROM clean_calls
    GROUP BY ALL
)
