-- Every scalar of the billing document.
WITH companies AS (
    SELECT *, 'companies/' || row_number() OVER (ORDER BY report_order NULLS LAST, tenant) AS place
    FROM tenants
    JOIN billing_coverage USING (tenant)
), texts (prefix, fields) AS (
    SELECT NULL, MAP {
        'last_updated': '2024-05-22 16:30 UTC',
        'reference_date': '2024-05-22',
        'fiscal_year/this_year_label': 'Apr 2024 – Mar 2025',
        'fiscal_year/last_year_label': 'Apr 2023 – Mar 2024'}
    UNION ALL
    SELECT 'period_meta/' || period_name, MAP {
        'start': period_start::VARCHAR, 'end': period_end::VARCHAR}
    FROM report_periods
    UNION ALL
    SELECT place, MAP {
        'name': display_name, 'db': tenant,
        'latest_call_date': latest_call_date::VARCHAR, 'latest_sms_date': latest_sms_date::VARCHAR}
    FROM companies
    UNION ALL
    SELECT 'daily_data/' || tenant, MAP {'name': display_name} FROM companies
), numbers (prefix, fields) AS (
    SELECT 'totals/' || period_name, MAP {
        'call_cost': call_cost, 'call_calls': call_calls,
        'sms_cost': sms_cost, 'sms_count': sms_count}
    FROM billing_grand_totals
    UNION ALL
    SELECT place, MAP {'call_days_cached': call_days_cached, 'sms_days_cached': sms_days_cached}
    FROM companies
    UNION ALL
    SELECT place || unnest(['/call/', '/sms/']) || period_name, unnest([
        MAP {'calls': calls, 'cost': call_cost, 'duration_sec': duration_sec},
        MAP {'cost': sms_cost, 'sms_count': sms_count, 'sms_units': sms_units}])
    FROM billing_offline_report
    JOIN companies USING (tenant)
    UNION ALL
    SELECT concat_ws('/', 'daily_data', tenant, channel, bill_date), if(channel = 'call',
        MAP {'calls': calls, 'cost': cost, 'duration_sec': duration_sec},
        MAP {'cost': cost, 'sms_count': sms_count, 'sms_units': sms_units})
    FROM billing_daily_detail
)
SELECT
    concat_ws('/', prefix, unnest(map_keys(fields))) AS path,
    unnest(map_values(fields)) AS number_value,
    NULL::VARCHAR AS text_value
FROM numbers
UNION ALL
SELECT concat_ws('/', prefix, unnest(map_keys(fields))), NULL, unnest(map_values(fields))
FROM texts
