WITH ${base} ${launch}
s AS (
  SELECT l.tenant_key, l.dt, l.status, coalesce(p.pilot_from, DATE '2099-12-31') AS launch_day,
         CAST(sum(CASE WHEN l.status IN (0,5) THEN 1 ELSE 0 END) OVER (PARTITION BY l.tenant_key ORDER BY l.dt ROWS UNBOUNDED PRECEDING) AS INTEGER) AS v_start_days
  FROM ledger l LEFT JOIN pilots p USING (tenant_key))
SELECT tenant_key, dt, status,
  CASE status WHEN 0 THEN 'integration' WHEN 5 THEN 'preparing launch' WHEN 1 THEN 'active' WHEN 2 THEN 'suspended'
              WHEN 3 THEN 'archived' WHEN 4 THEN 'deleted' WHEN 6 THEN 'returned to sales' END AS status_name,
  v_start_days, CAST(CASE WHEN dt = launch_day THEN 1 ELSE 0 END AS INTEGER) AS start_flag
FROM s WHERE dt <= launch_day
