-- The daily ledger of all billing documents.
SELECT * REPLACE (cost::DOUBLE AS cost)
FROM source_days
