-- The period report of all billing documents.
SELECT * EXCLUDE (ledger)
FROM period_reports
WHERE ledger = 'source'
