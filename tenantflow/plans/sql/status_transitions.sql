WITH ${base}
p AS (SELECT tenant_key, dt, lag(status) OVER (PARTITION BY tenant_key ORDER BY dt) AS from_status, status AS to_status FROM ledger)
SELECT tenant_key, dt, from_status, to_status,
  CASE WHEN from_status IN (1,2) AND to_status IN (3,4) THEN 'churn'
       WHEN from_status IN (3,4) AND to_status IN (1,2) THEN 'win_back'
       WHEN from_status = 1 AND to_status = 2 THEN 'suspend'
       WHEN from_status = 2 AND to_status = 1 THEN 'resume'
       WHEN from_status = 1 AND to_status IN (0,5,6) THEN 'to_integration'
       WHEN from_status IN (0,5,6) AND to_status = 1 THEN 'from_integration'
       ELSE 'other' END AS kind
FROM p WHERE from_status IS NOT NULL AND from_status <> to_status
