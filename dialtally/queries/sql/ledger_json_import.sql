-- The JSON ledgers as a table.
SELECT * REPLACE (cost::DOUBLE AS cost)
FROM stored_days
