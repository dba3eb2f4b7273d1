-- The export loses nothing.
SELECT *
FROM billing_daily_ledger
