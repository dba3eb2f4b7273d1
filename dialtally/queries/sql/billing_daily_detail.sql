-- The billed tenants' stored days of this and the previous fiscal year.
SELECT ledger_json_import.*, display_name
FROM ledger_json_import
JOIN tenants USING (tenant)
WHERE included AND bill_date >= DATE '2023-04-01'
