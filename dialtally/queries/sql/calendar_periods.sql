-- The ten periods as of every billed date and every day of 2023 and 2024.
WITH landmarks AS (
    SELECT
        d,
        d - (isodow(d) - 1)::INT AS monday,
        make_date(year(d), month(d), 1) AS month_start,
        (month_start - INTERVAL 1 MONTH)::DATE AS previous_start,
        (d - INTERVAL 1 MONTH)::DATE AS month_ago,
        make_date(year(d) - (month(d) < 4)::INT, 4, 1) AS april
    FROM (
        SELECT bill_date AS d FROM billing_documents WHERE year(bill_date) >= 3
        UNION
        SELECT DATE '2023-01-01' + range::INT FROM range(731)
    )
)
SELECT d AS reference_date, span[1] AS period_name, span[2] AS period_start, span[3] AS period_end
FROM (
    SELECT d, unnest([
        ('today', d, d),
        ('this_week', monday, d),
        ('last_week', monday - 7, monday - 1),
        ('current_month', month_start, d),
        ('last_month_same_date', previous_start, month_ago),
        ('last_month_total', previous_start, month_start - 1),
        ('last_month_same_day', month_ago, month_ago),
        ('rolling_12m', (d - INTERVAL 1 YEAR)::DATE, d),
        ('this_year', april, d),
        ('last_year', (april - INTERVAL 1 YEAR)::DATE, april - 1)]) AS span
    FROM landmarks
)
