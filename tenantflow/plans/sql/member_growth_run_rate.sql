WITH tn AS (SELECT * FROM tenants WHERE NOT coalesce(is_test, false)),
nm AS (
  SELECT tenant_key, count(*) AS n FROM members
  WHERE CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) >= DATE '2025-01-01' - INTERVAL 180 DAY
    AND CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) < DATE '2025-01-01'
  GROUP BY 1)
SELECT tn.tenant_key, CAST(coalesce(nm.n, 0) AS BIGINT) AS new_members, 30.0 * coalesce(nm.n, 0) / 180.0 AS run_rate
FROM tn LEFT JOIN nm USING (tenant_key)
