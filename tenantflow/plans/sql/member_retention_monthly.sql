WITH ${sold},
x AS (
  SELECT tenant_key, member_id, paid_amount, date_trunc('month', dt) AS m,
         min(date_trunc('month', dt)) OVER (PARTITION BY tenant_key, member_id) AS c
  FROM sold WHERE paid_amount > 0 AND member_id IS NOT NULL),
sizes AS (SELECT tenant_key, c, count(DISTINCT member_id) AS n FROM x GROUP BY 1, 2)
SELECT tenant_key, CAST(c AS DATE) AS cohort, CAST(date_diff('month', c, m) AS INTEGER) AS month_no, any_value(n) AS cohort_size,
       count(DISTINCT member_id) AS buyers, count(*) AS orders, CAST(sum(paid_amount) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT member_id) / any_value(n) AS retention
FROM x JOIN sizes USING (tenant_key, c) GROUP BY tenant_key, c, m
