-- Every raw language with its clean and display names.
SELECT raw AS raw_value, language, display_name, count(*) AS sessions
FROM flat_calls
JOIN clean_values ON raw = raw_language
JOIN language_names USING (language)
GROUP BY ALL
