WITH c AS (SELECT DISTINCT tenant_key, billed_at, operation, billing_amount, stat_amount, mailing_id FROM charges)
SELECT tenant_key, CAST((billed_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS dt,
  CAST(coalesce(sum(billing_amount) FILTER (WHERE operation = 0), 0) AS DECIMAL(18,2)) AS subscription,
  CAST(coalesce(sum(billing_amount) FILTER (WHERE operation > 0), 0) AS DECIMAL(18,2)) AS messaging,
  CAST(coalesce(sum(coalesce(stat_amount, 0)), 0) AS DECIMAL(18,2)) AS platform_cost,
  CAST(count(*) AS BIGINT) AS rows
FROM c GROUP BY 1, 2
