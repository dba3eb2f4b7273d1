-- The days of the JSON ledgers, with exact costs.
WITH days AS (
    SELECT
        tenant,
        channel,
        unnest(map_entries(json_transform(doc -> channel, '"MAP(VARCHAR, JSON)"'))) AS entry
    FROM (
        SELECT
            tenant,
            unnest(['call', 'sms']) AS channel,
            if(json_valid(ledger_json), ledger_json, NULL) AS doc
        FROM stored_ledger
    )
), measured AS (
    SELECT
        tenant,
        channel,
        try_cast(entry.key AS DATE) AS bill_date,
        list_transform(
            json_extract(entry.value, ['cost', 'calls', 'duration_sec', 'sms_count', 'sms_units']),
            lambda value: if(json_type(value) IN ('UBIGINT', 'BIGINT', 'DOUBLE'),
                             value::VARCHAR, '0')::DECIMAL(38, 18)) AS numbers
    FROM days
    WHERE regexp_full_match(entry.key, '\d{4}-\d\d-\d\d') AND json_type(entry.value) = 'OBJECT'
)
SELECT
    tenant, channel, bill_date,
    round_even(numbers[1], 6)::DECIMAL(38, 6) AS cost,
    if(channel = 'call', trunc(numbers[2]), 0)::BIGINT AS calls,
    if(channel = 'call', trunc(numbers[3]), 0)::BIGINT AS duration_sec,
    if(channel = 'sms', trunc(numbers[4]), 0)::BIGINT AS sms_count,
    if(channel = 'sms', trunc(numbers[5]), 0)::BIGINT AS sms_units
FROM measured
WHERE year(bill_date) >= 1
