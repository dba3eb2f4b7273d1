-- Every tenant's periods as of sixteen month ends.
SELECT
    tenant, reference_date, period_name,
    sum(calls)::BIGINT AS calls,
    round_even(coalesce(sum(cost) FILTER (channel = 'call'), 0), 2)::DOUBLE AS call_cost,
    sum(sms_count)::BIGINT AS sms_count,
    round_even(coalesce(sum(cost) FILTER (channel = 'sms'), 0), 2)::DOUBLE AS sms_cost
FROM source_days
JOIN calendar_periods ON bill_date BETWEEN period_start AND period_end
WHERE reference_date = last_day(reference_date)
  AND reference_date BETWEEN DATE '2023-01-31' AND DATE '2024-04-30'
GROUP BY ALL
