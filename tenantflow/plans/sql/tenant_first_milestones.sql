WITH ${base} ${launch}
j AS (SELECT l.*, s.is_start FROM ledger l JOIN launches s USING (tenant_key, dt))
SELECT tenant_key,
  min(dt) FILTER (WHERE daily_fee > 0) AS first_paid,
  CAST(arg_min(fee, dt) FILTER (WHERE daily_fee > 0) AS BIGINT) AS fee_first_paid,
  min(dt) FILTER (WHERE is_start) AS first_launch,
  CAST(arg_min(fee, dt) FILTER (WHERE is_start) AS BIGINT) AS fee_first_launch,
  min(dt) FILTER (WHERE status = 2) AS first_suspended,
  min(dt) FILTER (WHERE status IN (3,4)) AS first_lost,
  CAST(arg_min(fee, dt) FILTER (WHERE status IN (3,4)) AS BIGINT) AS fee_first_lost,
  CAST(sum(daily_fee) AS DECIMAL(18,2)) AS total_revenue
FROM j GROUP BY tenant_key
