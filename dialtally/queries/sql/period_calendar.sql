-- The ten periods as of every billed date.
SELECT *
FROM calendar_periods
WHERE reference_date IN (SELECT bill_date FROM source_days)
