-- Monthly cost with the month before and the fiscal year to date.
WITH months AS (
    SELECT
        tenant,
        channel,
        date_trunc('month', bill_date)::DATE AS month_start,
        (year(bill_date) - (month(bill_date) < 4)::INT)::INT AS fiscal_year,
        sum(cost) AS cost,
        count(*) FILTER (calls > 0 OR sms_count > 0 OR cost > 0) AS active_days
    FROM source_days
    GROUP BY ALL
)
SELECT
    tenant, channel, m.month_start, m.fiscal_year,
    round_even(m.cost, 2)::DOUBLE AS cost,
    round_even(sum(if(o.month_start = m.month_start - INTERVAL 1 MONTH, o.cost, 0)), 2)::DOUBLE
        AS previous_cost,
    round_even(sum(o.cost) FILTER (o.fiscal_year = m.fiscal_year), 2)::DOUBLE AS fiscal_ytd_cost,
    m.active_days
FROM months m
JOIN months o USING (tenant, channel)
WHERE o.month_start <= m.month_start
GROUP BY ALL
