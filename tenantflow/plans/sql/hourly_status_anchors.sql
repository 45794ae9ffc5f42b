WITH tn AS (SELECT * FROM tenants WHERE NOT coalesce(is_test, false)),
sl AS (SELECT DISTINCT tenant_key, created_at, status FROM tenant_status_log WHERE tenant_key IN (SELECT tenant_key FROM tn)),
l AS (
  SELECT tenant_key, created_at, status,
         CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS dt,
         date_trunc('hour', (created_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR) AS hr
  FROM sl),
g AS (
  SELECT tenant_key, dt,
    max(hr) FILTER (WHERE status = 1) AS a1, max(hr) FILTER (WHERE status IN (0,5,6)) AS a2,
    max(hr) FILTER (WHERE status IN (3,4)) AS a3, max(hr) FILTER (WHERE status = 2) AS a4
  FROM l GROUP BY 1, 2),
last AS (SELECT * FROM (SELECT tenant_key, dt, status, row_number() OVER (PARTITION BY tenant_key, dt ORDER BY created_at DESC, status DESC) AS rn FROM l) WHERE rn = 1)
SELECT g.tenant_key, g.dt, last.status AS status_chg,
  coalesce(a1, dt + INTERVAL 21 HOUR) AS anchor_active, coalesce(a2, dt + INTERVAL 21 HOUR) AS anchor_integration,
  coalesce(a3, dt + INTERVAL 21 HOUR) AS anchor_lost, coalesce(a4, dt + INTERVAL 21 HOUR) AS anchor_suspended
FROM g JOIN last USING (tenant_key, dt)
