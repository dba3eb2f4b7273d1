-- Each account's months after the nightly run, and how the run changed them.
WITH months AS (
    SELECT
        restated, tenant, channel,
        date_trunc('month', bill_date)::DATE AS month_start,
        count(*) AS days,
        sum(cost) AS cost,
        [sum(calls), sum(duration_sec), sum(sms_count), sum(sms_units)]::BIGINT[] AS counts,
        max(bill_date) FILTER (calls > 0 OR sms_count > 0 OR cost > 0) AS last_active_date
    FROM (
        SELECT false AS restated, * FROM stored_days
        UNION ALL
        SELECT true, * FROM restated_days
    )
    GROUP BY ALL
)
SELECT
    tenant, channel, month_start,
    coalesce(later.days, 0) AS days,
    coalesce(later.cost, 0)::DOUBLE AS cost,
    coalesce(later.counts[1], 0) AS calls,
    coalesce(later.counts[2], 0) AS duration_sec,
    coalesce(later.counts[3], 0) AS sms_count,
    coalesce(later.counts[4], 0) AS sms_units,
    later.last_active_date,
    coalesce(earlier.cost, 0)::DOUBLE AS cost_before,
    CASE WHEN earlier.days IS NULL THEN 'added'
         WHEN later.days IS NULL THEN 'removed'
         WHEN earlier.days = later.days AND earlier.cost = later.cost
              AND earlier.counts = later.counts
              AND earlier.last_active_date IS NOT DISTINCT FROM later.last_active_date THEN 'same'
         ELSE 'changed' END AS change
FROM (SELECT * FROM months WHERE NOT restated) earlier
FULL JOIN (SELECT * FROM months WHERE restated) later USING (tenant, channel, month_start)
