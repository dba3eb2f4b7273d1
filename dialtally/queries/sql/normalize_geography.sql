-- Every raw state and region, by language, with the clean values.
SELECT
    raw_state, raw_region, language, state, region, state_source, region_source,
    count(*) AS sessions
FROM clean_calls
GROUP BY ALL
