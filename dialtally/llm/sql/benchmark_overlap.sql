WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), words AS (
    SELECT id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS size
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY id, is_item ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM words
), windows AS (
    SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(size, 13)
), candidates AS (
    SELECT id AS doc_id, place, run[:width] AS run
    FROM runs, (SELECT DISTINCT len(run) AS width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit
          FROM candidates JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts
LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
