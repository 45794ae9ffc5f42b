WITH ${base}
rv AS (SELECT *, sum(CASE WHEN daily_fee > 0 THEN 1 ELSE 0 END) OVER w AS lt, sum(daily_fee) OVER w AS ltv
       FROM ledger WINDOW w AS (PARTITION BY tenant_key ORDER BY dt ROWS UNBOUNDED PRECEDING)),
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_key ORDER BY dt DESC) AS rn FROM rv WHERE daily_fee > 0) WHERE rn = 1),
fa AS (SELECT tenant_key, min(dt) AS first_archived FROM ledger WHERE status = 3 GROUP BY 1),
ls AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_key ORDER BY created_at DESC,
      (account_manager IS NOT NULL)::INT + (sales_manager IS NOT NULL)::INT + (project_manager IS NOT NULL)::INT
      + (archive_reason IS NOT NULL)::INT + (archive_comment IS NOT NULL)::INT + (possible_come_back IS NOT NULL)::INT DESC,
      archive_reason DESC NULLS LAST, archive_comment DESC NULLS LAST) AS rn
    FROM sett) WHERE rn = 1)
SELECT tn.tenant_key, tn.status,
  coalesce(CAST((tn.discontinued_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE), CAST(lp.dt + INTERVAL 1 DAY AS DATE), fa.first_archived) AS loss_date,
  lp.dt AS last_paid_day, ls.archive_reason, ls.archive_comment, ls.possible_come_back,
  CAST(lp.fee AS BIGINT) AS fee_last, CAST(lp.lt AS BIGINT) AS lt_last, CAST(lp.ltv AS DECIMAL(18,2)) AS ltv_last,
  lp.account_manager
FROM tn LEFT JOIN lp USING (tenant_key) LEFT JOIN fa USING (tenant_key) LEFT JOIN ls USING (tenant_key)
WHERE tn.status IN (2, 3, 4)
