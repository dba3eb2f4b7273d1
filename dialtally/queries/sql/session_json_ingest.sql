-- What becomes of each message of the feed.
SELECT
    message_id, tenant, status,
    make_timestamptz(epoch_us(created_clock)) AS created_at,
    if(status = 'malformed', NULL, coalesce(stated_sec, 0)) AS duration_sec,
    execution_id, start_time, disposition_code, language_detected, campaign_flag
FROM feed_messages
