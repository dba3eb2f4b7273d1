-- The most calls in progress at a start time, per tenant and day.
WITH edges AS (
    SELECT
        tenant,
        unnest([started_at, started_at + to_seconds(duration_sec)]) AS moment,
        unnest([1, -1]) AS step
    FROM strict_calls
    WHERE time_source = 'start_time' AND connected = 1 AND duration_sec > 0
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY tenant ORDER BY moment) AS in_progress FROM edges
)
SELECT
    tenant,
    moment::DATE AS call_date,
    count(*) AS calls,
    max(in_progress)::BIGINT AS peak_calls,
    strftime(first(moment ORDER BY in_progress DESC, moment), '%H:%M:%S') AS peak_time
FROM levels
WHERE step = 1
GROUP BY ALL
