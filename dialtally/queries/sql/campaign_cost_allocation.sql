-- Each campaign's share of the call charges.
SELECT
    c.tenant,
    campaign,
    count(*) AS total,
    sum(positive)::BIGINT AS positive,
    coalesce(fsum(cost::DOUBLE / calls_of_day), 0) AS allocated_cost,
    allocated_cost / nullif(sum(positive), 0) AS cost_per_positive
FROM (SELECT *, count(*) OVER (PARTITION BY tenant, call_date) AS calls_of_day FROM strict_calls) c
LEFT JOIN source_days d ON d.tenant = c.tenant AND channel = 'call' AND bill_date = call_date
GROUP BY c.tenant, campaign
