WITH ${base}
plan_days AS (
  SELECT l.tenant_key, l.dt, l.daily_fee, l.fee, p.tariff_id, p.tariff_name
  FROM ledger l LEFT JOIN tenant_tariffs p
    ON p.tenant_key = l.tenant_key AND l.dt >= p.valid_from AND l.dt <= coalesce(p.valid_to, DATE '2099-12-31')
  QUALIFY row_number() OVER (PARTITION BY l.tenant_key, l.dt ORDER BY p.created_at DESC, p.tariff_id DESC, p.tariff_name DESC) = 1),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_key ORDER BY dt) - row_number() OVER (PARTITION BY tenant_key, tariff_id ORDER BY dt) AS run
  FROM plan_days)
SELECT tenant_key, min(dt) AS date_from, max(dt) AS date_to, tariff_id, nullif(arg_max(coalesce(tariff_name, ''), dt), '') AS tariff_name,
       count(*) FILTER (daily_fee > 0) AS paid_days, CAST(sum(daily_fee) AS DECIMAL(28,2)) AS revenue, arg_max(fee, dt) AS last_fee
FROM runs GROUP BY tenant_key, tariff_id, run
