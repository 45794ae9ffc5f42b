WITH tn AS (SELECT * FROM tenants WHERE NOT coalesce(is_test, false)),
c AS (SELECT tenant_key, CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS created_day FROM tn)
SELECT tenant_key, CAST(d AS DATE) AS dt, CAST(date_diff('day', created_day, CAST(d AS DATE)) AS INTEGER) AS day_index
FROM c, unnest(range(created_day::TIMESTAMP, DATE '2025-01-01'::TIMESTAMP, INTERVAL 1 DAY)) AS g(d)
