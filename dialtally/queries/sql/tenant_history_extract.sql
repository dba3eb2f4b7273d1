-- Every call and billing document of the tenants without a checkpoint of the last 72 hours.
SELECT records.*
FROM (
    SELECT
        'session' AS source,
        session_id AS record_id,
        tenant,
        make_timestamp(epoch_us(created_at))::DATE AS record_date,
        execution_id,
        user_info.row.CAMPAIGN_NAME AS campaign_name,
        NULL::DOUBLE AS cost
    FROM call_sessions
    UNION ALL
    SELECT channel, doc_id, tenant, bill_date, NULL, NULL, cost::DOUBLE FROM billing_documents
) records
JOIN refresh_modes USING (tenant)
WHERE last_time IS NULL OR last_time < TIMESTAMPTZ '2024-05-19 16:30:00+00'
