-- What the refresh reads and produces per tenant.
SELECT
    tenant, refresh_modes.mode, executions,
    count(session_id) AS sessions,
    count(DISTINCT (state, use_case, language, region, campaign, call_date, call_hour))
        FILTER (session_id IS NOT NULL) AS campaign_rows
FROM refresh_modes
LEFT JOIN incremental_sessions USING (tenant)
LEFT JOIN clean_calls USING (tenant, session_id)
GROUP BY ALL
