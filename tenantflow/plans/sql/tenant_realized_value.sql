WITH ${base}
x AS (SELECT 1)
SELECT tenant_key, dt,
  CAST(sum(CASE WHEN daily_fee > 0 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS lt_on_date,
  CAST(sum(daily_fee) OVER w AS DECIMAL(18,2)) AS ltv_on_date
FROM ledger WINDOW w AS (PARTITION BY tenant_key ORDER BY dt ROWS UNBOUNDED PRECEDING)
