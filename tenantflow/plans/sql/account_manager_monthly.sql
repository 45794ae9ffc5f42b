WITH ${base} ${launch} ${flags}
dyn AS (
  SELECT l.tenant_key, l.dt, l.status, l.fee, l.account_manager, f.pilot, CAST(date_trunc('month', l.dt) AS DATE) AS month,
         CASE WHEN NOT s.is_start AND l.status NOT IN (0,5,6)
              THEN l.fee - coalesce(lag(l.fee) OVER (PARTITION BY l.tenant_key ORDER BY l.dt), 0) ELSE 0 END AS fee_delta
  FROM ledger l JOIN launches s USING (tenant_key, dt) JOIN flags f USING (tenant_key, dt)),
tm AS (
  SELECT tenant_key, month, max(dt) AS snap_dt, sum(fee_delta) AS net,
         sum(CASE WHEN status IN (3,4) THEN least(fee_delta, 0) ELSE 0 END) AS lost
  FROM dyn GROUP BY 1, 2),
sn AS (
  SELECT tm.*, d.status, d.fee, d.pilot, d.account_manager
  FROM tm JOIN dyn d ON d.tenant_key = tm.tenant_key AND d.dt = tm.snap_dt
  WHERE d.account_manager IS NOT NULL),
g AS (
  SELECT account_manager, month, count(*) FILTER (WHERE status = 1) AS active, count(*) FILTER (WHERE status = 5) AS ready,
         count(*) FILTER (WHERE pilot = 1) AS pilot, sum(fee) AS fee, count(*) FILTER (WHERE abs(net) > 1000) AS movers,
         sum(lost) AS lost_fee
  FROM sn GROUP BY 1, 2)
SELECT account_manager, month, CAST(active AS BIGINT) AS active, CAST(ready AS BIGINT) AS ready, CAST(pilot AS BIGINT) AS pilot,
  CAST(fee AS BIGINT) AS fee, CAST(movers AS BIGINT) AS movers, CAST(lost_fee AS BIGINT) AS lost_fee,
  CAST(coalesce(lag(fee) OVER (PARTITION BY account_manager ORDER BY month), 0) AS BIGINT) AS prev_fee
FROM g
