-- Picked against freshly stored calls per resumed tenant.
SELECT
    tenant,
    refresh_modes.mode,
    count(*) FILTER (created_at > last_time) AS fresh,
    count(pick.mode) AS picked,
    count(*) FILTER (created_at > last_time AND pick.mode IS NULL) AS missed,
    count(pick.mode) FILTER (created_at <= last_time OR created_at IS NULL) AS picked_older
FROM refresh_modes
LEFT JOIN call_sessions USING (tenant)
LEFT JOIN incremental_sessions pick USING (tenant, session_id)
WHERE last_time IS NOT NULL
GROUP BY ALL
