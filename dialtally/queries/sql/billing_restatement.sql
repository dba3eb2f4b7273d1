-- The ledger after the nightly run.
SELECT * REPLACE (cost::DOUBLE AS cost)
FROM restated_days
