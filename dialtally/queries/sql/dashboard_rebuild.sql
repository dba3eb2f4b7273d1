-- Every number of the dashboard document.
SELECT
    section, coalesce(tenant, '') AS tenant, position, label,
    CASE figure WHEN 'conn_pct' THEN 'connPct'
                WHEN 'efficiency_rate' THEN 'efficiencyRate'
                WHEN 'duration_h' THEN 'durationH'
                ELSE figure END AS metric,
    value
FROM (
    SELECT 'company' AS section, * FROM dashboard_by_company
    UNION ALL BY NAME SELECT 'region' AS section, * FROM dashboard_by_region
    UNION ALL BY NAME SELECT 'usecase' AS section, * FROM dashboard_by_use_case
    UNION ALL BY NAME SELECT 'language' AS section, * FROM dashboard_by_language
    UNION ALL BY NAME SELECT 'date' AS section, * FROM dashboard_by_date
    UNION ALL BY NAME SELECT 'hour' AS section, * FROM dashboard_by_hour
    UNION ALL BY NAME SELECT 'compDateData' AS section, * FROM company_date_series
    UNION ALL BY NAME SELECT 'compHourData' AS section, * FROM company_hour_series
) UNPIVOT (value FOR figure IN (
    total, connected, positive, negative, other, disposed,
    conn_pct, success, efficiency_rate, listen, mht, duration_h))
UNION ALL
SELECT 'kpis', '', 0, '', figure, value
FROM dashboard_kpis UNPIVOT (value FOR figure IN (COLUMNS(*)))
