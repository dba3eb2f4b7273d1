-- Every combination of raw dimensions, with its clean values.
SELECT
    combinations.*,
    l.language,
    u.use_case,
    coalesce(nullif(s.state, 'UNKNOWN'), home_state.canonical, 'UNKNOWN') AS state,
    coalesce(nullif(r.region, 'UNKNOWN'), home_region.canonical, 'UNKNOWN') AS region,
    CASE WHEN s.state <> 'UNKNOWN' THEN 'given'
         WHEN home_state.term IS NOT NULL THEN 'language'
         ELSE 'none' END AS state_source,
    CASE WHEN r.region <> 'UNKNOWN' THEN 'given'
         WHEN home_region.term IS NOT NULL THEN 'language'
         ELSE 'none' END AS region_source
FROM (
    SELECT raw_language, raw_state, raw_region, raw_use_case FROM flat_calls
    UNION
    SELECT raw_language, raw_state, raw_region, raw_use_case FROM feed_messages
) combinations
JOIN clean_values l ON l.raw = raw_language
JOIN clean_values s ON s.raw = raw_state
JOIN clean_values r ON r.raw = raw_region
JOIN clean_values u ON u.raw = raw_use_case
LEFT JOIN vocabulary home_state
    ON home_state.kind = 'language_state' AND home_state.term = l.language
LEFT JOIN vocabulary home_region
    ON home_region.kind = 'language_region' AND home_region.term = l.language
