-- The period report of the stored ledger.
SELECT * EXCLUDE (ledger)
FROM period_reports
WHERE ledger = 'stored'
