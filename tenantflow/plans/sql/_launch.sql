lb AS (
  SELECT *, CASE WHEN status IN (0,1,5,6) AND lag(status) OVER (PARTITION BY tenant_key ORDER BY dt) IN (3,4) THEN 1 ELSE 0 END AS boundary
  FROM ledger),
le AS (
  SELECT *, CAST(coalesce(sum(boundary) OVER (PARTITION BY tenant_key ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS episode
  FROM lb),
lfs AS (
  SELECT tenant_key, episode, min(dt) AS fsd, arg_min(fee, dt) AS fs
  FROM le WHERE fee > 0 AND status IN (1,2) GROUP BY 1, 2),
launches AS (
  SELECT le.tenant_key, le.dt, le.episode, coalesce(lfs.fsd, DATE '2099-12-31') AS fee_start_date,
         CAST(coalesce(lfs.fs, 0) AS BIGINT) AS fee_start, le.dt = coalesce(lfs.fsd, DATE '2099-12-31') AS is_start
  FROM le LEFT JOIN lfs USING (tenant_key, episode)),
pilots AS (
  SELECT tenant_key, min(dt) AS pilot_from, min(dt) + INTERVAL 29 DAY AS pilot_to FROM launches WHERE is_start GROUP BY 1),
clock0 AS (
  SELECT *, lag(status) OVER (PARTITION BY tenant_key ORDER BY dt) AS prev_status FROM ledger),
clock1 AS (
  SELECT *, CASE WHEN status IN (3,4) AND prev_status IS NOT NULL AND prev_status NOT IN (3,4) THEN 1 ELSE 0 END AS tb FROM clock0),
clock2 AS (
  SELECT *, CAST(coalesce(sum(tb) OVER (PARTITION BY tenant_key ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS episode
  FROM clock1),
clock AS (
  SELECT *, CAST(sum(CASE WHEN status IN (0,5) AND NOT ((month(dt) = 12 AND day(dt) = 31) OR (month(dt) = 1 AND day(dt) <= 8)) THEN 1 ELSE 0 END)
              OVER (PARTITION BY tenant_key, episode ORDER BY dt ROWS UNBOUNDED PRECEDING) AS INTEGER) AS days_on_int
  FROM clock2),
ttl AS (
  SELECT tenant_key, episode, max(dt) AS dt, CAST(arg_max(days_on_int, dt) AS INTEGER) AS v_start_days
  FROM clock c
  WHERE status = 1 AND prev_status IN (0,5,6)
    AND NOT EXISTS (SELECT 1 FROM clock c2 WHERE c2.tenant_key = c.tenant_key AND c2.episode = c.episode
                    AND c2.dt > c.dt AND c2.status IN (0,5,6))
  GROUP BY 1, 2),
