WITH tn AS (SELECT * FROM tenants WHERE NOT coalesce(is_test, false)),
a AS (
  SELECT tenant_key, CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS dt, entity, operator_id,
    CASE WHEN contains(operator_roles, 'role_cashier') THEN 'cashier'
         WHEN contains(operator_roles, 'role_admin') THEN 'admin'
         WHEN contains(operator_roles, 'role_client_manager') THEN 'client_manager' ELSE 'other' END AS role_group
  FROM operator_audit WHERE tenant_key IN (SELECT tenant_key FROM tn) AND lower(operation) <> 'delete')
SELECT tenant_key, dt, entity, role_group, CAST(count(*) AS BIGINT) AS actions, CAST(count(DISTINCT operator_id) AS BIGINT) AS operators
FROM a GROUP BY 1, 2, 3, 4
