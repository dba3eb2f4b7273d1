-- Figures per hour label of the right shape.
SELECT
    hour_label,
    shown_hour AS label,
    row_number() OVER (ORDER BY call_hour NULLS LAST, hour_label)::INT AS position,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(positive)::BIGINT AS positive,
    sum(negative)::BIGINT AS negative,
    sum(other)::BIGINT AS other,
    sum(disposed)::BIGINT AS disposed,
    if(sum(total) = 0, 0, printf('%.2f', sum(connected) / sum(total) * 100)::DOUBLE) AS conn_pct,
    if(sum(connected) = 0, 0,
       least(100, printf('%.2f', sum(positive) / sum(connected) * 100)::DOUBLE)) AS success,
    if(sum(connected) = 0, 0,
       least(100, printf('%.2f', sum(disposed) / sum(connected) * 100)::DOUBLE)) AS efficiency_rate
FROM rollup_lines
WHERE regexp_full_match(hour_label, '\d\d?:\d\d:\d\d [AP]M')
GROUP BY hour_label, shown_hour, call_hour
