-- Daily counters over typed sessions and the feed.
SELECT
    tenant, call_date,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(disposed)::BIGINT AS disposed,
    sum(duration_sec)::BIGINT AS duration_sec,
    sum(positive)::BIGINT AS positive,
    sum(negative)::BIGINT AS negative,
    sum(other)::BIGINT AS other,
    sum(listen)::BIGINT AS listen,
    count(origin) AS from_feed
FROM (
    SELECT * FROM strict_calls
    UNION ALL BY NAME
    SELECT * FROM lenient_calls WHERE origin = 'feed'
)
GROUP BY ALL
