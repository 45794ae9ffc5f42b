mem AS (SELECT * FROM members WHERE tenant_key IN (SELECT tenant_key FROM tn)),
flows AS (
  SELECT tenant_key, dt, sum(c) AS created, sum(d) AS deleted FROM (
    SELECT tenant_key, CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS dt, 1 AS c, 0 AS d FROM mem
    UNION ALL
    SELECT tenant_key, CAST((updated_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE), 0, 1 FROM mem WHERE is_deleted) GROUP BY 1, 2),
stock AS (
  SELECT l.tenant_key, l.dt,
    CAST((SELECT coalesce(sum(f.created - f.deleted), 0) FROM flows f WHERE f.tenant_key = l.tenant_key AND f.dt <= l.dt) AS BIGINT) AS members,
    CAST(coalesce(ft.created, 0) AS BIGINT) AS created_today, CAST(coalesce(ft.deleted, 0) AS BIGINT) AS deleted_today
  FROM ledger l LEFT JOIN flows ft USING (tenant_key, dt)),
