-- Every raw campaign flag with its use case.
SELECT raw_use_case AS raw_value, use_case, count(*) AS sessions
FROM clean_calls
GROUP BY ALL
