pl AS (
  SELECT DISTINCT p.tenant_key, p.created_at, p.price_per_client
  FROM tenant_price_log p WHERE p.tenant_key IN (SELECT tenant_key FROM tn)
    AND p.price_per_client IS NOT NULL AND json_valid(p.price_per_client)
    AND json_array_length(p.price_per_client) > 0),
pv AS (
  SELECT tenant_key, created_at, price_per_client,
         CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) + 1 AS valid_from
  FROM pl),
pv2 AS (SELECT *, lead(valid_from) OVER (PARTITION BY tenant_key ORDER BY created_at) AS valid_to FROM pv),
ent AS (
  SELECT tenant_key, created_at, valid_from, valid_to,
         CAST(json_extract(e, '$.clients')::DOUBLE AS BIGINT) AS clients,
         CAST(json_extract(e, '$.monthly')::DOUBLE AS BIGINT) AS monthly
  FROM pv2, unnest(CAST(json_extract(price_per_client, '$[*]') AS JSON[])) AS u(e)),
ent2 AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_key, created_at ORDER BY clients, monthly) AS k,
         count(*) OVER (PARTITION BY tenant_key, created_at) AS n
  FROM ent),
bands AS (
  SELECT tenant_key, created_at, valid_from, valid_to,
         coalesce(lag(clients) OVER (PARTITION BY tenant_key, created_at ORDER BY k) + 1, 0) AS band_from,
         clients AS band_to, monthly
  FROM ent2
  UNION ALL
  SELECT tenant_key, created_at, valid_from, valid_to, clients + 1, 999999999, monthly FROM ent2 WHERE k = n),
