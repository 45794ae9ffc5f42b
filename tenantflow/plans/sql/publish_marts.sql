WITH ${base} ${launch} ${flags}
x AS (SELECT 1)
SELECT 'tenant_ledger_daily' AS table_name, CAST(count(*) AS BIGINT) AS rows, min(dt) AS min_dt, max(dt) AS max_dt, 10 AS columns FROM ledger
UNION ALL SELECT 'tenant_launches', count(*), min(dt), max(dt), 6 FROM launches
UNION ALL SELECT 'fee_dynamics_daily', count(*), min(dt), max(dt), 8 FROM ledger
UNION ALL SELECT 'lifecycle_flags_daily', count(*), min(dt), max(dt), 13 FROM flags
UNION ALL SELECT 'tenant_debt_daily', count(*), min(dt), max(dt), 5 FROM ledger
