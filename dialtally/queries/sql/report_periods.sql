-- The ten periods as of the snapshot.
SELECT period_name, period_start, period_end
FROM calendar_periods
WHERE reference_date = DATE '2024-05-22'
