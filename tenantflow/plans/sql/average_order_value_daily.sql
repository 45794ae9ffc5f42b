WITH ${base} ${launch}
x AS (SELECT 1)
SELECT l.tenant_key, l.dt, CAST(l.fee AS BIGINT) AS aov
FROM ledger l
WHERE l.status = 1 AND l.fee > 0
  AND NOT EXISTS (SELECT 1 FROM launches s WHERE s.tenant_key = l.tenant_key AND s.dt = l.dt AND s.is_start)
