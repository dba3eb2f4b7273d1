-- The period report of the restated ledger.
SELECT * EXCLUDE (ledger)
FROM period_reports
WHERE ledger = 'restated'
