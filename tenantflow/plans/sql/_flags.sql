f0 AS (
  SELECT l.tenant_key, l.dt, l.status,
    CAST(CASE WHEN l.status = 0 THEN 1 ELSE 0 END AS INTEGER) AS integration,
    CAST(CASE WHEN l.status = 5 THEN 1 ELSE 0 END AS INTEGER) AS integration_active,
    CAST(CASE WHEN l.status = 1 AND l.dt >= p.pilot_from AND l.dt <= p.pilot_to THEN 1 ELSE 0 END AS INTEGER) AS pilot,
    CAST(CASE WHEN l.status = 2 THEN 1 ELSE 0 END AS INTEGER) AS stopped,
    CAST(CASE WHEN l.status IN (3,4) THEN 1 ELSE 0 END AS INTEGER) AS lost,
    CAST(CASE WHEN l.status = 1 THEN 1 ELSE 0 END AS INTEGER) AS total
  FROM ledger l LEFT JOIN pilots p USING (tenant_key)),
flags AS (
  SELECT tenant_key, dt, integration, integration_active, pilot, stopped, lost, total,
    CAST(CASE WHEN integration = 1 AND coalesce(lag(integration) OVER w, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS integration_in,
    CAST(CASE WHEN integration_active = 1 AND coalesce(lag(integration_active) OVER w, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS integration_active_in,
    CAST(CASE WHEN pilot = 1 AND coalesce(lag(pilot) OVER w, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS pilot_in,
    CAST(CASE WHEN stopped = 1 AND coalesce(lag(stopped) OVER w, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS stopped_in,
    CAST(CASE WHEN lost = 1 AND coalesce(lag(lost) OVER w, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS lost_in
  FROM f0 WINDOW w AS (PARTITION BY tenant_key ORDER BY dt)),
