WITH ${base} ${launch}
d0 AS (
  SELECT l.tenant_key, l.dt, l.status, l.fee, s.is_start,
         CAST(l.fee - coalesce(lag(l.fee) OVER (PARTITION BY l.tenant_key ORDER BY l.dt), 0) AS BIGINT) AS fee_delta_all
  FROM ledger l JOIN launches s USING (tenant_key, dt)),
d1 AS (
  SELECT *, CAST(CASE WHEN NOT is_start AND status NOT IN (0,5,6) THEN fee_delta_all ELSE 0 END AS BIGINT) AS fee_delta,
         date_trunc('month', dt) AS m
  FROM d0),
d2 AS (
  SELECT *, sum(fee_delta) OVER (PARTITION BY tenant_key, m) AS net,
         row_number() OVER (PARTITION BY tenant_key, m ORDER BY abs(fee_delta) DESC, dt) AS rk
  FROM d1)
SELECT tenant_key, dt, fee_delta_all, fee_delta,
       CAST(greatest(fee_delta, 0) AS BIGINT) AS fee_up, CAST(least(fee_delta, 0) AS BIGINT) AS fee_down,
       CAST(CASE WHEN rk = 1 AND net > 0 THEN net ELSE 0 END AS BIGINT) AS month_net_up,
       CAST(CASE WHEN rk = 1 AND net < 0 THEN net ELSE 0 END AS BIGINT) AS month_net_down
FROM d2
