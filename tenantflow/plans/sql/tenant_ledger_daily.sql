WITH ${base}
x AS (SELECT 1)
SELECT tenant_key, dt, status, daily_fee, fee, deposit, balance, account_manager, sales_manager, project_manager
FROM ledger
