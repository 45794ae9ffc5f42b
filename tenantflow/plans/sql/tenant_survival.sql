WITH ${base}
lives AS (
  SELECT nullif(trim(json_extract_string(t.extra_fields, '$.industry[0]')), '') AS industry, days, ended
  FROM (SELECT tenant_key, count(*) FILTER (daily_fee > 0) AS days, arg_max(status, dt) IN (2, 3, 4) AS ended FROM ledger GROUP BY 1) l
  JOIN tn t USING (tenant_key) WHERE days > 0),
steps AS (
  SELECT a.industry, a.days, count(*) AS at_risk, count(*) FILTER (b.days = a.days AND b.ended) AS ended,
         count(*) FILTER (b.days = a.days AND NOT b.ended) AS ongoing
  FROM (SELECT DISTINCT industry, days FROM lives) a JOIN lives b ON a.industry IS NOT DISTINCT FROM b.industry AND b.days >= a.days
  GROUP BY 1, 2),
curve AS (
  SELECT *, lag(days, 1, 0) OVER w AS before, product(1 - ended / at_risk) OVER w AS survival
  FROM steps WINDOW w AS (PARTITION BY industry ORDER BY days))
SELECT industry, days, at_risk, ended, ongoing, survival,
       sum((days - before) * coalesce(kept, 1)) OVER (PARTITION BY industry ORDER BY days) AS expected_days
FROM (SELECT *, lag(survival) OVER (PARTITION BY industry ORDER BY days) AS kept FROM curve)
