-- Each tenant's calls by how late they were stored.
SELECT
    tenant,
    CASE WHEN lag IS NULL THEN 'unknown'
         WHEN lag < 0 THEN 'negative'
         WHEN lag <= 3599 THEN 'within_1h'
         WHEN lag <= 86399 THEN 'within_24h'
         WHEN lag <= 259199 THEN 'within_72h'
         ELSE 'beyond_72h' END AS bucket,
    count(*) AS sessions,
    max(lag) AS max_lag_sec,
    count(*) / max(of_tenant) AS share
FROM (
    SELECT
        tenant,
        count(*) OVER (PARTITION BY tenant) AS of_tenant,
        floor((epoch_us(created_at) - epoch_us(started_at)) / 1000000)::BIGINT + 19800 AS lag
    FROM strict_calls
)
GROUP BY ALL
