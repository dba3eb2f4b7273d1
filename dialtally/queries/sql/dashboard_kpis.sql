-- The twelve headline figures.
SELECT
    total AS total_calls,
    connected AS connected_calls,
    if(total = 0, 0, printf('%.2f', connected / total * 100)::DOUBLE) AS connect_rate,
    printf('%.1f', printf('%.2f', seconds / 3600)::DOUBLE)::DOUBLE AS total_hours,
    positive, negative, other, disposed,
    if(connected = 0, 0, printf('%.2f', disposed / connected * 100)::DOUBLE) AS efficiency_rate,
    positive + negative AS listen_count,
    if(connected = 0, 0, printf('%.2f', listen_count / connected * 100)::DOUBLE) AS listen_rate,
    (SELECT count(*) FROM dashboard_by_company) AS companies_count
FROM (
    SELECT
        coalesce(sum(COLUMNS('total|connected|positive|negative|other|disposed')), 0)::BIGINT,
        coalesce(sum(duration_sec), 0) AS seconds
    FROM rollup_lines
)
