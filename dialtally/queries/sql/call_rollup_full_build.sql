-- The hourly rollup of the selected tenants.
SELECT hourly_rollup.*
FROM hourly_rollup
JOIN tenant_selection USING (tenant)
WHERE selected
