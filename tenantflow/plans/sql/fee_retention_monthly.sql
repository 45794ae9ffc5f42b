WITH ${base} ${launch}
c AS (SELECT tenant_key, date_trunc('month', min(dt)) AS cohort FROM launches WHERE is_start GROUP BY 1),
g AS (
  SELECT c.tenant_key, c.cohort, CAST(n AS INTEGER) AS month_no, coalesce(l.fee, 0) AS fee, coalesce(f.fee, 0) AS first_fee
  FROM c, LATERAL (SELECT unnest(range(0, date_diff('month', c.cohort, DATE '2025-01-01'))) AS n)
  LEFT JOIN ledger l ON l.tenant_key = c.tenant_key AND l.dt = last_day(c.cohort + to_months(CAST(n AS INTEGER)))
  LEFT JOIN ledger f ON f.tenant_key = c.tenant_key AND f.dt = last_day(c.cohort))
SELECT CAST(cohort AS DATE) AS cohort, month_no, count(*) AS tenants, count(*) FILTER (fee > 0) AS paying,
       CAST(sum(fee) AS BIGINT) AS fee, CAST(sum(least(fee, first_fee)) AS BIGINT) AS kept_fee,
       CASE WHEN sum(first_fee) > 0 THEN sum(fee) / sum(first_fee) END AS net_retention,
       CASE WHEN sum(first_fee) > 0 THEN sum(least(fee, first_fee)) / sum(first_fee) END AS gross_retention
FROM g GROUP BY cohort, month_no
