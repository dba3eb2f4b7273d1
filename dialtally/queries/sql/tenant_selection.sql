-- Which tenants are discovered and which are read.
SELECT
    tenant,
    NOT excluded AND tenant NOT IN ('admin', 'config', 'local') AS discovered,
    if(bool_or(included) OVER (), included, discovered) AS selected
FROM tenants
