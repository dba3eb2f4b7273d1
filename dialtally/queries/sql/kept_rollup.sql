-- The stored lines that the refresh builds on.
SELECT *
FROM rollup_lines
WHERE EXISTS (SELECT 1 FROM refresh_modes WHERE mode <> 'first_run')
