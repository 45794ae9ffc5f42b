WITH ${base} ${launch}
lm AS (SELECT tenant_key, dt, status, CAST(date_trunc('month', dt) AS DATE) AS month FROM ledger),
onb AS (SELECT month, count(DISTINCT tenant_key) AS n FROM lm WHERE status IN (0,5) GROUP BY 1),
sta AS (SELECT CAST(date_trunc('month', dt) AS DATE) AS month, count(DISTINCT tenant_key) AS n FROM launches WHERE is_start GROUP BY 1),
days AS (SELECT DISTINCT dt, month FROM lm)
SELECT d.dt, d.month, CAST(coalesce(sta.n, 0) AS BIGINT) AS started, CAST(coalesce(onb.n, 0) AS BIGINT) AS onboarding,
       CASE WHEN coalesce(onb.n, 0) = 0 THEN NULL ELSE coalesce(sta.n, 0)::DOUBLE / onb.n END AS cr
FROM days d LEFT JOIN sta USING (month) LEFT JOIN onb USING (month)
