-- State spellings grouped through one-letter edits, by comparing every pair.
WITH RECURSIVE spellings AS (
    SELECT
        lower(regexp_replace(raw_state, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS spelling,
        count(*) AS sessions
    FROM flat_calls
    WHERE length(spelling) >= 5
    GROUP BY ALL
), near AS (
    SELECT unnest([a.spelling, b.spelling]) AS one, unnest([b.spelling, a.spelling]) AS other
    FROM spellings a
    JOIN spellings b ON length(a.spelling) - length(b.spelling) IN (0, 1)
    WHERE list_bool_or(list_transform(
        range(length(a.spelling)),
        lambda i: left(a.spelling, i) || substr(a.spelling, i + 2)
            IN (b.spelling, left(b.spelling, i) || substr(b.spelling, i + 2))))
), reached (one, other) AS (
    SELECT spelling, spelling FROM spellings
    UNION
    SELECT reached.one, near.other FROM reached JOIN near ON near.one = reached.other
)
SELECT
    s.spelling,
    s.sessions,
    first(member.spelling ORDER BY member.sessions DESC, member.spelling) AS suggested,
    count(*) AS cluster_size,
    s.spelling IN (SELECT term FROM vocabulary WHERE kind = 'state_alias') AS listed
FROM spellings s
JOIN reached ON one = s.spelling
JOIN spellings member ON member.spelling = other
GROUP BY s.spelling, s.sessions
