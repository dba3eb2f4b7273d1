-- Each use case's outcomes by code.
SELECT
    use_case,
    code,
    CASE WHEN positive = 1 THEN 'positive' WHEN negative = 1 THEN 'negative' ELSE 'other' END
        AS outcome,
    count(*) AS sessions,
    count(*) FILTER (connected = 0) AS unconnected,
    count(DISTINCT tenant) AS tenants,
    count(*) / sum(count(*)) OVER (PARTITION BY use_case) AS share
FROM clean_calls
WHERE disposed = 1
GROUP BY use_case, code, positive, negative
