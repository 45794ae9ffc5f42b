WITH ${base} ${launch}
named AS (
  SELECT tn.tenant_key,
         coalesce((SELECT sales_manager FROM sett s WHERE s.tenant_key = tn.tenant_key AND sales_manager IS NOT NULL ORDER BY created_at DESC, sales_manager DESC LIMIT 1), 'Unknown') AS sales_manager,
         coalesce((SELECT lead_type FROM sett s WHERE s.tenant_key = tn.tenant_key AND lead_type IS NOT NULL ORDER BY created_at DESC, lead_type DESC LIMIT 1), 'Unknown') AS lead_type,
         coalesce((SELECT lead_source FROM sett s WHERE s.tenant_key = tn.tenant_key AND lead_source IS NOT NULL ORDER BY created_at DESC, lead_source DESC LIMIT 1), 'Unknown') AS lead_source
  FROM tn),
last_day AS (SELECT tenant_key, arg_max(status, dt) = 1 AS live, arg_max(fee, dt) AS fee, sum(daily_fee) AS revenue FROM ledger GROUP BY 1),
one AS (
  SELECT n.*, coalesce(live, false) AS live, CASE WHEN live THEN fee ELSE 0 END AS fee, coalesce(revenue, 0) AS revenue,
         n.tenant_key IN (SELECT tenant_key FROM launches WHERE is_start) AS launched
  FROM named n LEFT JOIN last_day USING (tenant_key))
SELECT sales_manager, lead_type, lead_source, count(*) AS tenants, count(*) FILTER (launched) AS launched, count(*) FILTER (live) AS live,
       CAST(sum(fee) AS BIGINT) AS fee, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, count(*) FILTER (launched) / count(*) AS launch_rate
FROM one GROUP BY CUBE (sales_manager, lead_type, lead_source)
