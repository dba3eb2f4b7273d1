-- The day, week and fiscal year of each tenant's last run.
SELECT
    tenant,
    ist::DATE - (hour(ist) < 19)::INT AS reference_date,
    reference_date - (isodow(reference_date) - 1)::INT AS week_start,
    week_start + 6 AS week_end,
    make_date(year(reference_date) - (month(reference_date) < 4)::INT, 4, 1) AS fiscal_start,
    make_date(year(fiscal_start) + 1, 3, 31) AS fiscal_end,
    printf('Apr %d – Mar %d', year(fiscal_start), year(fiscal_end)) AS this_year_label,
    printf('Apr %d – Mar %d', year(fiscal_start) - 1, year(fiscal_start)) AS last_year_label,
    (DATE '2024-05-22' - reference_date)::INT AS days_behind
FROM (
    SELECT tenant, make_timestamp(epoch_us(last_run)) + INTERVAL 330 MINUTES AS ist
    FROM billing_checkpoints
)
