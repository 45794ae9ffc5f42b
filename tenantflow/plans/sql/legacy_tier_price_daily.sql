WITH ${base} ${stock} ${prices}
fc AS (SELECT tenant_key, TRY_CAST(json_extract_string(extra_fields, '$.expectedClientsCount') AS BIGINT) AS forecast_members FROM tn),
cov AS (
  SELECT s.tenant_key, s.dt, s.members, v.created_at
  FROM stock s JOIN pv2 v ON v.tenant_key = s.tenant_key AND s.dt >= v.valid_from
       AND s.dt < least(coalesce(v.valid_to, DATE '2025-01-01'), DATE '2025-01-01'))
SELECT c.tenant_key, c.dt, c.members, CAST(b.band_from AS BIGINT) AS band_from, CAST(b.band_to AS BIGINT) AS band_to,
       CAST(b.monthly AS BIGINT) AS fee_value, fc.forecast_members, CAST(bf.monthly AS BIGINT) AS fee_value_forecast
FROM cov c
LEFT JOIN bands b ON b.tenant_key = c.tenant_key AND b.created_at = c.created_at AND c.members BETWEEN b.band_from AND b.band_to
LEFT JOIN fc ON fc.tenant_key = c.tenant_key
LEFT JOIN bands bf ON bf.tenant_key = c.tenant_key AND bf.created_at = c.created_at AND fc.forecast_members BETWEEN bf.band_from AND bf.band_to
UNION ALL
SELECT s.tenant_key, s.dt, s.members, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, fc.forecast_members, NULL::BIGINT
FROM stock s LEFT JOIN fc USING (tenant_key)
WHERE s.tenant_key NOT IN (SELECT tenant_key FROM pv2)
