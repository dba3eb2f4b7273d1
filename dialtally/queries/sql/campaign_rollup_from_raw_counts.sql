-- Cleaning after counting gives what cleaning before does.
SELECT *
FROM campaign_rollup
