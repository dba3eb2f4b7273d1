-- How a reset and then a backfill change the rollup. They cover different tenants, so each can be
-- compared with the imported rollup. Repeating them changes nothing.
WITH sides AS (
    SELECT *, unnest([1, 2]) AS correction, -1 AS side FROM rollup_csv_import
    UNION ALL
    SELECT * EXCLUDE (rebuilt), 1, 1 FROM rollup_tenant_reset
    UNION ALL
    SELECT * EXCLUDE (recounted), 2, 1 FROM rollup_date_backfill
), compared AS (
    SELECT
        correction, tenant, state, use_case, language, region, date_label, hour_label,
        CASE sum(side) WHEN 1 THEN 'insert' WHEN -1 THEN 'delete' ELSE 'update' END AS change,
        sum(side * total)::BIGINT AS total,
        sum(side * connected)::BIGINT AS connected,
        sum(side * disposed)::BIGINT AS disposed,
        round(sum(side * duration_sec), 6) AS duration_sec,
        sum(side * positive)::BIGINT AS positive,
        sum(side * negative)::BIGINT AS negative,
        sum(side * other)::BIGINT AS other,
        sum(side * listen)::BIGINT AS listen
    FROM sides
    GROUP BY ALL
)
SELECT *
FROM compared
WHERE change <> 'update'
   OR [total, connected, disposed, duration_sec, positive, negative, other, listen]
      <> [0, 0, 0, 0, 0, 0, 0, 0]
