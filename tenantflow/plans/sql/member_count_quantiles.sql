WITH ${base} ${stock}
pk AS (SELECT tenant_key, max(members) AS peak FROM stock GROUP BY 1 HAVING max(members) > 1000)
SELECT CAST(count(*) AS BIGINT) AS tenants,
  quantile_cont(peak::DOUBLE, 0.2) AS p20, quantile_cont(peak::DOUBLE, 0.4) AS p40,
  quantile_cont(peak::DOUBLE, 0.6) AS p60, quantile_cont(peak::DOUBLE, 0.8) AS p80
FROM pk
