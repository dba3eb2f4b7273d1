-- What each floor adds to the billed figures.
SELECT *, calls_added > 0 OR cost_added > 0 OR duration_added > 0 AS binds
FROM (
    SELECT
        f.tenant,
        period_name,
        coalesce(sum(d.calls), 0)::BIGINT AS calls,
        round_even(coalesce(sum(d.cost), 0), 2)::DOUBLE AS cost,
        coalesce(sum(d.duration_sec), 0)::BIGINT AS duration_sec,
        greatest(0, max(f.calls) - coalesce(sum(d.calls), 0))::BIGINT AS calls_added,
        greatest(0, round_even(max(f.cost), 2)::DECIMAL(30, 2)
                    - round_even(coalesce(sum(d.cost), 0), 2)::DECIMAL(30, 2))::DOUBLE
            AS cost_added,
        greatest(0, max(f.duration_sec) - coalesce(sum(d.duration_sec), 0))::BIGINT
            AS duration_added
    FROM billing_floors f
    JOIN report_periods USING (period_name)
    LEFT JOIN source_days d
        ON d.tenant = f.tenant AND channel = 'call'
       AND bill_date BETWEEN period_start AND period_end
    GROUP BY ALL
)
