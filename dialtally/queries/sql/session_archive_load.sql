-- Every call with the load that archives it.
SELECT
    session_id,
    CASE WHEN created_at > TIMESTAMPTZ '2024-05-22 16:30:00+00' THEN 3
         WHEN created_at > TIMESTAMPTZ '2024-05-21 16:30:00+00' THEN 2
         ELSE 1 END AS load_number,
    make_timestamp(epoch_us(created_at))::DATE AS arrival_date,
    tenant,
    execution_id,
    created_at,
    call_info.StartTime AS start_time,
    user_info.row.CAMPAIGN_NAME AS campaign_name,
    length(transcript) AS transcript_length
FROM call_sessions
