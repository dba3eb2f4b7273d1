-- Each call with its counters, clean dimensions and rollup labels.
SELECT
    *,
    strftime(call_date, '%d-%m-%Y') AS date_label,
    strftime(call_time, '%I:00:00 %p') AS hour_label,
    strftime(call_date, '%Y-%m') AS call_month
FROM strict_calls
JOIN clean_dimensions USING (raw_language, raw_state, raw_region, raw_use_case)
