WITH ${base}
x AS (SELECT 1)
SELECT dt, account_manager, status, CAST(sum(daily_fee) AS DECIMAL(18,2)) AS revenue, count(DISTINCT tenant_key) AS tenants
FROM ledger GROUP BY dt, account_manager, status
