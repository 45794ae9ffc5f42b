WITH ${base}
x AS (SELECT 1)
SELECT tenant_key, dt, account_manager, sales_manager, project_manager FROM managers
