-- Figures per known language, with its share of all connected calls.
SELECT
    language,
    display_name AS label,
    row_number() OVER (ORDER BY language)::INT AS position,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(positive)::BIGINT AS positive,
    sum(negative)::BIGINT AS negative,
    sum(other)::BIGINT AS other,
    sum(disposed)::BIGINT AS disposed,
    if(overall = 0, 0, printf('%.2f', sum(connected) / overall * 100)::DOUBLE) AS conn_pct,
    if(sum(connected) = 0, 0,
       least(100, printf('%.2f', sum(positive) / sum(connected) * 100)::DOUBLE)) AS success,
    if(sum(connected) = 0, 0,
       least(100, printf('%.2f', sum(disposed) / sum(connected) * 100)::DOUBLE)) AS efficiency_rate
FROM (SELECT *, sum(connected) OVER () AS overall FROM rollup_repair)
JOIN language_names USING (language)
WHERE language <> 'unknown'
GROUP BY language, display_name, overall
