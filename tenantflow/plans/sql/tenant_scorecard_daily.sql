WITH ${base} ${launch} ${flags}
dyn AS (
  SELECT l.tenant_key, l.dt,
         CASE WHEN NOT s.is_start AND l.status NOT IN (0,5,6)
              THEN l.fee - coalesce(lag(l.fee) OVER (PARTITION BY l.tenant_key ORDER BY l.dt), 0) ELSE 0 END AS fee_delta
  FROM ledger l JOIN launches s USING (tenant_key, dt)),
am AS (SELECT account_manager, dt, CASE WHEN sum(fee) > 0 THEN 1 ELSE 0 END AS active_flag FROM ledger WHERE account_manager IS NOT NULL GROUP BY 1, 2)
SELECT l.tenant_key, l.dt, l.status, l.fee, l.daily_fee, l.balance, l.account_manager, l.sales_manager,
  CAST(d.fee_delta AS BIGINT) AS fee_delta, CAST(greatest(d.fee_delta, 0) AS BIGINT) AS fee_up, CAST(least(d.fee_delta, 0) AS BIGINT) AS fee_down,
  CAST(CASE WHEN l.balance < 0 AND l.status NOT IN (3,4) THEN -l.balance ELSE 0 END AS DECIMAL(18,2)) AS debt,
  CAST(sum(CASE WHEN l.daily_fee > 0 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS lt_on_date,
  CAST(sum(l.daily_fee) OVER w AS DECIMAL(18,2)) AS ltv_on_date,
  f.pilot, f.lost, s.fee_start_date,
  CASE WHEN l.status = 1 AND l.fee > 0 AND NOT s.is_start THEN CAST(l.fee AS BIGINT) END AS aov,
  CAST(am.active_flag AS INTEGER) AS manager_active
FROM ledger l JOIN dyn d USING (tenant_key, dt) JOIN flags f USING (tenant_key, dt) JOIN launches s USING (tenant_key, dt)
LEFT JOIN am ON am.account_manager = l.account_manager AND am.dt = l.dt
WINDOW w AS (PARTITION BY l.tenant_key ORDER BY l.dt ROWS UNBOUNDED PRECEDING)
