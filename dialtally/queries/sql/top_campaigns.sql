-- Each tenant's three best campaigns per month.
SELECT
    tenant,
    call_month,
    row_number() OVER (
        PARTITION BY tenant, call_month ORDER BY sum(positive) DESC, count(*), campaign
    )::INT AS position,
    campaign,
    sum(total)::BIGINT AS total,
    sum(connected)::BIGINT AS connected,
    sum(positive)::BIGINT AS positive
FROM clean_calls
WHERE campaign <> 'UNKNOWN'
GROUP BY tenant, call_month, campaign
QUALIFY position <= 3
