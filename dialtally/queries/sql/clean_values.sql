-- Every raw dimension value, and what it means as a language, state, region or use case.
WITH raw_values AS (
    SELECT unnest([raw_language, raw_state, raw_region, raw_use_case]) AS raw FROM flat_calls
    UNION
    SELECT unnest([raw_language, raw_state, raw_region, raw_use_case]) FROM feed_messages
    UNION
    SELECT unnest([coalesce(language, ''), coalesce(use_case, '')]) FROM stored_rollup
), parts AS (
    SELECT
        raw,
        regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare,
        lower(bare) AS low,
        CASE WHEN contains(low, '/') THEN split_part(low, '/', 1)
             WHEN contains(low, '-') THEN split_part(low, '-', 1)
             WHEN contains(low, ',') THEN split_part(low, ',', 1)
             WHEN contains(low, '_') THEN split_part(low, '_', 1)
             WHEN contains(low, ' ') THEN split_part(low, ' ', 1) END AS head,
        regexp_replace(head, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare_head
    FROM raw_values
), looked_up AS (
    SELECT
        *,
        coalesce(
            (SELECT canonical FROM vocabulary WHERE kind = 'language_alias' AND term = bare_head),
            bare_head) AS head_language,
        (SELECT map(list(kind), list(canonical)) FROM vocabulary WHERE term = low) AS aliases
    FROM parts
)
SELECT
    raw,
    CASE WHEN regexp_full_match(low, '[?\t-\r\x85\pZ]*|[+-]?(nan|inf|infinity)')
             OR regexp_full_match(low, '[+-]?(\p{Nd}+\.?\p{Nd}*|\.\p{Nd}+)(e[+-]?\p{Nd}+)?')
             THEN 'unknown'
         WHEN aliases['language_alias'] IS NOT NULL THEN aliases['language_alias']
         WHEN head IS NULL THEN low
         WHEN head_language IN (
             SELECT term FROM vocabulary WHERE kind IN ('language_region', 'language_state'))
             THEN head_language
         ELSE 'unknown' END AS language,
    CASE WHEN bare = '' OR bare IN (SELECT term FROM vocabulary WHERE kind = 'state_junk')
             THEN 'UNKNOWN'
         ELSE coalesce(aliases['state_alias'], upper(bare)) END AS state,
    CASE WHEN bare = '' OR bare IN (SELECT term FROM vocabulary WHERE kind = 'use_case_junk')
             THEN 'UNKNOWN'
         ELSE coalesce(aliases['use_case_alias'], upper(bare)) END AS use_case,
    coalesce(aliases['region_alias'], 'UNKNOWN') AS region
FROM looked_up
