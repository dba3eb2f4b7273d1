-- Every clean language with its display name.
SELECT DISTINCT
    language,
    array_to_string(
        list_transform(
            regexp_extract_all(language, '[\p{Ll}\p{Lu}\p{Lt}]+|[^\p{Ll}\p{Lu}\p{Lt}]+'),
            lambda word: upper(word[1]) || word[2:]),
        '') AS display_name
FROM clean_values
