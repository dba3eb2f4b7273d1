-- Each tenant's figures in the files that are delivered after both refreshes.
WITH calls AS (
    SELECT
        tenant,
        count(*) AS lines,
        sum(total)::BIGINT AS calls,
        sum(connected)::BIGINT AS answered,
        sum(duration_sec::VARCHAR::DECIMAL(38, 18))::VARCHAR::DOUBLE AS seconds
    FROM call_hourly_refresh
    GROUP BY tenant
), bills AS (
    SELECT
        tenant,
        call_cost,
        sms_cost,
        (SELECT count(*) FROM restated_days d
         WHERE d.tenant = p.tenant AND bill_date >= '2023-04-01') AS billing_days
    FROM billing_nightly_refresh p
    WHERE period_name = 'this_year'
)
SELECT
    tenant,
    coalesce(lines, 0) AS csv_rows,
    coalesce(calls, 0) AS csv_total,
    coalesce(seconds, 0) AS csv_seconds,
    if(calls > 0, calls, NULL) AS dashboard_total,
    if(calls > 0, printf('%.2f', answered / calls * 100)::DOUBLE, NULL) AS conn_pct,
    call_cost,
    sms_cost,
    billing_days
FROM calls
FULL JOIN bills USING (tenant)
