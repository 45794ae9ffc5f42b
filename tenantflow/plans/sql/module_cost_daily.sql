WITH ${facts}
c AS (
  SELECT c.tenant_key, CAST((c.billed_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS dt, c.operation,
         coalesce(c.stat_amount, 0) AS cost, m.type, m.trigger_type,
         coalesce(m.trigger_type BETWEEN 8 AND 11, false) AS cart
  FROM chg c LEFT JOIN mailings m ON m.mailing_id = c.mailing_id
  WHERE c.operation > 0 AND (c.billed_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR >= TIMESTAMP '2023-04-01 00:00:00')
SELECT tenant_key, dt,
  CAST(sum(cost) AS DECIMAL(18,2)) AS total,
  CAST(coalesce(sum(cost) FILTER (WHERE type = 0 AND NOT cart), 0) AS DECIMAL(18,2)) AS automatic,
  CAST(coalesce(sum(cost) FILTER (WHERE type = 1), 0) AS DECIMAL(18,2)) AS manual,
  CAST(coalesce(sum(cost) FILTER (WHERE cart), 0) AS DECIMAL(18,2)) AS cart,
  CAST(coalesce(sum(cost) FILTER (WHERE operation = 1), 0) AS DECIMAL(18,2)) AS sms,
  CAST(coalesce(sum(cost) FILTER (WHERE operation = 2 AND NOT cart), 0) AS DECIMAL(18,2)) AS email,
  CAST(coalesce(sum(cost) FILTER (WHERE operation = 3), 0) AS DECIMAL(18,2)) AS push,
  CAST(coalesce(sum(cost) FILTER (WHERE operation = 4), 0) AS DECIMAL(18,2)) AS viber
FROM c GROUP BY tenant_key, dt
