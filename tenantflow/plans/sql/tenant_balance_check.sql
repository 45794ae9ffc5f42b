WITH ${base}
cl AS (SELECT tenant_key, min(dt) AS first_dt, max(dt) AS last_dt, arg_max(balance, dt) AS closing_balance FROM ledger GROUP BY 1),
di AS (SELECT d.tenant_key, sum(d.deposit) AS s FROM ddep d WHERE (d.tenant_key, d.dt) IN (SELECT tenant_key, dt FROM ledger) GROUP BY 1),
ci AS (SELECT c.tenant_key, sum(c.daily_fee) AS s FROM dchg c WHERE (c.tenant_key, c.dt) IN (SELECT tenant_key, dt FROM ledger) GROUP BY 1),
r AS (
  SELECT cl.tenant_key, first_dt, last_dt, CAST(closing_balance AS DECIMAL(18,2)) AS closing_balance,
         CAST(coalesce(di.s, 0) AS DECIMAL(18,2)) AS deposits_in_range,
         CAST(coalesce(ci.s, 0) AS DECIMAL(18,2)) AS charges_in_range
  FROM cl LEFT JOIN di USING (tenant_key) LEFT JOIN ci USING (tenant_key))
SELECT tenant_key, first_dt, last_dt, closing_balance, deposits_in_range, charges_in_range,
       CAST(closing_balance - (deposits_in_range - charges_in_range) AS DECIMAL(18,2)) AS difference,
       closing_balance - (deposits_in_range - charges_in_range) = 0 AS ok
FROM r
