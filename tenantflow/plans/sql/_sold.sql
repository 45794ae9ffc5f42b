sold AS (
  SELECT p.*, CAST(p.created_at AT TIME ZONE 'UTC' + INTERVAL 3 HOUR AS DATE) AS dt
  FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY loaded_at DESC) AS rn FROM purchases) p
  JOIN tenants t USING (tenant_key) WHERE rn = 1 AND NOT t.is_test)
