WITH ${base} ${launch}
st AS (SELECT tenant_key, fee_start_date, fee_start FROM launches WHERE is_start),
b0 AS (
  SELECT st.tenant_key, st.fee_start_date,
         CAST(coalesce(la.fee, st.fee_start) AS BIGINT) AS f,
         CAST(coalesce(t.v_start_days, 0) AS INTEGER) AS n
  FROM st
  LEFT JOIN pilots p USING (tenant_key)
  LEFT JOIN ledger la ON la.tenant_key = st.tenant_key AND la.dt = CAST(p.pilot_to + INTERVAL 1 DAY AS DATE)
  LEFT JOIN clock c ON c.tenant_key = st.tenant_key AND c.dt = st.fee_start_date
  LEFT JOIN ttl t ON t.tenant_key = st.tenant_key AND t.episode = c.episode),
b1 AS (
  SELECT *, CAST(f AS HUGEINT) * 730 + CAST(66 - n AS HUGEINT) * f * 12 * (CASE WHEN n <= 55 THEN 3 WHEN n <= 65 THEN 2 ELSE 0 END) AS num
  FROM b0)
SELECT tenant_key, fee_start_date, f AS launch_fee, n AS onboarding_days,
       CAST(sign(num) * ((abs(num) + 3650) // 7300) AS BIGINT) AS bonus
FROM b1
