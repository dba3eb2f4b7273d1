-- What closing April 2024 does to each billed account.
WITH costs AS (
    SELECT
        ledger, tenant, period_name,
        unnest(['call', 'sms']) AS channel,
        unnest([call_cost, sms_cost]) AS cost
    FROM period_reports
), accounts AS (
    SELECT
        tenant,
        channel,
        max(cost) FILTER (ledger = 'stored' AND period_name = 'last_month_total') AS cost_before,
        max(cost) FILTER (ledger = 'closed' AND period_name = 'last_month_total') AS cost_after,
        max(cost) FILTER (ledger = 'closed' AND period_name = 'this_year') AS year_cost
    FROM costs
    GROUP BY ALL
), compared AS (
    SELECT
        tenant,
        channel,
        count(*) FILTER (a.cost IS NULL) AS days_added,
        count(*) FILTER (b.cost IS NULL) AS days_removed,
        count(*) FILTER (
            a.cost <> b.cost OR a.calls <> b.calls OR a.duration_sec <> b.duration_sec
            OR a.sms_count <> b.sms_count OR a.sms_units <> b.sms_units) AS days_changed
    FROM stored_days a FULL JOIN closed_days b USING (tenant, channel, bill_date)
    GROUP BY ALL
), answered AS (
    SELECT DISTINCT tenant, channel, 'replace' AS action
    FROM source_days
    WHERE bill_date BETWEEN '2024-04-01' AND '2024-04-30'
)
SELECT
    tenant,
    channel,
    coalesce(action, 'keep') AS action,
    coalesce(days_added, 0) AS days_added,
    coalesce(days_removed, 0) AS days_removed,
    coalesce(days_changed, 0) AS days_changed,
    cost_before,
    cost_after,
    (cost_after::DECIMAL(18, 2) - cost_before::DECIMAL(18, 2))::DOUBLE AS adjustment,
    year_cost
FROM accounts
LEFT JOIN compared USING (tenant, channel)
LEFT JOIN answered USING (tenant, channel)
